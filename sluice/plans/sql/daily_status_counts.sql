WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
),
days AS (
    SELECT DISTINCT CAST(version AS DATE) AS day FROM valid
),
standing AS (
    SELECT d.day, v.status FROM days d JOIN valid v ON v.version < d.day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY d.day, v.shipment_id ORDER BY v.version DESC, v.seq DESC, v.batch_id DESC) = 1
)
SELECT day, status, count(*) AS shipments FROM standing GROUP BY ALL
