WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
)
SELECT shipment_id,
       count(*)::BIGINT AS records,
       count(*) FILTER (WHERE version IS NOT NULL)::BIGINT AS valid_records,
       count(DISTINCT batch_id)::BIGINT AS batches,
       min(version) AS first_version,
       max(version) AS last_version
FROM checked
WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
