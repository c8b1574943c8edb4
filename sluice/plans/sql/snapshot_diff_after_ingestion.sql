WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
),
pending AS (
    SELECT DISTINCT batch_id FROM landing_files
    WHERE batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS')
),
snap AS (
    SELECT shipment_id, timezone('UTC', shipment_last_modified_datetime) AS shipment_last_modified_datetime,
           seq, status, carrier, origin, destination, weight, fragile, items, notes
    FROM shipment_snapshot
),
winners AS (
    SELECT * FROM valid WHERE batch_id IN (SELECT batch_id FROM pending)
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY version DESC, seq DESC, batch_id DESC) = 1
),
classified AS (
    SELECT w.*, s.shipment_last_modified_datetime AS current_version,
           CASE WHEN s.shipment_id IS NULL THEN 'INSERT'
                WHEN w.version > s.shipment_last_modified_datetime THEN 'UPDATE'
                ELSE 'SKIP' END AS operation_type
    FROM winners w LEFT JOIN snap s USING (shipment_id)
),
new_snapshot AS (
SELECT shipment_id, version AS shipment_last_modified_datetime, seq, status, carrier, origin, destination, weight, fragile, items, notes
FROM classified WHERE operation_type <> 'SKIP'
UNION ALL
SELECT s.* FROM snap s
WHERE s.shipment_id NOT IN (SELECT shipment_id FROM classified WHERE operation_type <> 'SKIP')
),
diff AS (
    SELECT coalesce(o.shipment_id, n.shipment_id) AS shipment_id,
           o.shipment_id IS NOT NULL AS in_old, n.shipment_id IS NOT NULL AS in_new,
           list_filter([
            CASE WHEN o.shipment_last_modified_datetime IS DISTINCT FROM n.shipment_last_modified_datetime THEN 'shipment_last_modified_datetime' END,
            CASE WHEN o.seq IS DISTINCT FROM n.seq THEN 'seq' END,
            CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
            CASE WHEN o.carrier IS DISTINCT FROM n.carrier THEN 'carrier' END,
            CASE WHEN o.origin IS DISTINCT FROM n.origin THEN 'origin' END,
            CASE WHEN o.destination IS DISTINCT FROM n.destination THEN 'destination' END,
            CASE WHEN o.weight IS DISTINCT FROM n.weight THEN 'weight' END,
            CASE WHEN o.fragile IS DISTINCT FROM n.fragile THEN 'fragile' END,
            CASE WHEN o.items IS DISTINCT FROM n.items THEN 'items' END,
            CASE WHEN o.notes IS DISTINCT FROM n.notes THEN 'notes' END
           ], lambda x: x IS NOT NULL) AS changed
    FROM snap o FULL OUTER JOIN new_snapshot n ON o.shipment_id = n.shipment_id
)
SELECT shipment_id,
       CASE WHEN NOT in_old THEN 'ADDED' WHEN NOT in_new THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       CASE WHEN in_old AND in_new THEN changed ELSE []::VARCHAR[] END AS changed_columns
FROM diff
WHERE NOT in_old OR NOT in_new OR len(changed) > 0
