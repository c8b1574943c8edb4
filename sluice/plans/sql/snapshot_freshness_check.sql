WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
),
snap AS (
    SELECT shipment_id, timezone('UTC', shipment_last_modified_datetime) AS shipment_last_modified_datetime,
           seq, status, carrier, origin, destination, weight, fragile, items, notes
    FROM shipment_snapshot
),
landed AS (
    SELECT shipment_id, max(version) AS landed_version FROM valid
    WHERE batch_id IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS')
    GROUP BY shipment_id
)
SELECT l.shipment_id, l.landed_version, s.shipment_last_modified_datetime AS snapshot_version
FROM landed l LEFT JOIN snap s USING (shipment_id)
WHERE s.shipment_id IS NULL OR l.landed_version > s.shipment_last_modified_datetime
