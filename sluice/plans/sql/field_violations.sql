WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
)
SELECT batch_id, file_name, seq, shipment_id, shipment_last_modified_datetime AS version_text,
       CASE WHEN shipment_id IS NULL THEN 'NULL_KEY'
            WHEN shipment_last_modified_datetime IS NULL THEN 'NULL_VERSION'
            ELSE 'BAD_VERSION' END AS reason
FROM checked
WHERE shipment_id IS NULL OR version IS NULL
