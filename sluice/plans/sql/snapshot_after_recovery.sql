WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
),
recovered AS (
    SELECT *, CASE
        WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z'))
        WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S.%g%z'))
        END AS other_version
    FROM checked WHERE shipment_id IS NOT NULL AND version IS NULL
),
candidates AS (
    SELECT shipment_id, timezone('UTC', shipment_last_modified_datetime) AS version, 0 AS step, '' AS batch_id, seq, status, carrier, origin, destination, weight, fragile, items, notes
    FROM shipment_snapshot
    UNION ALL
    SELECT shipment_id, version, 1, batch_id, seq, status, carrier, origin, destination, weight, fragile, items, notes FROM valid
    WHERE batch_id IN (SELECT DISTINCT batch_id FROM landing_files WHERE batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS'))
    UNION ALL
    SELECT shipment_id, other_version, 2, batch_id, seq, status, carrier, origin, destination, weight, fragile, items, notes FROM recovered
    WHERE other_version IS NOT NULL AND batch_id IN (SELECT DISTINCT batch_id FROM landing_files WHERE batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS'))
)
SELECT shipment_id, version AS shipment_last_modified_datetime, seq, status, carrier, origin, destination, weight, fragile, items, notes
FROM candidates
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY version DESC, step, seq DESC, batch_id DESC) = 1
