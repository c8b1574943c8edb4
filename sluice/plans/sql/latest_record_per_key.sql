WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
)
SELECT shipment_id, version AS shipment_last_modified_datetime, seq, batch_id, status, carrier, origin, destination, weight, fragile, items, notes
FROM valid
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY version DESC, seq DESC, batch_id DESC) = 1
