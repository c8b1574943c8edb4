WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(shipment_last_modified_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-]((0[0-9]|1[0-7])[0-5][0-9]|1800)') THEN timezone('UTC', try_strptime(shipment_last_modified_datetime, '%Y-%m-%dT%H:%M:%S%z')) END AS version
    FROM shipment_records
),
valid AS (
    SELECT * FROM checked WHERE shipment_id IS NOT NULL AND version IS NOT NULL
),
per_folder AS (SELECT shipment_id, batch_id, max(version) AS m FROM valid GROUP BY shipment_id, batch_id),
before AS (
    SELECT shipment_id, batch_id,
           max(m) OVER (PARTITION BY shipment_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM per_folder
)
SELECT v.batch_id, v.seq, v.shipment_id, v.version, b.newest_before,
       (epoch(b.newest_before) - epoch(v.version))::BIGINT AS lag_seconds
FROM valid v JOIN before b USING (shipment_id, batch_id)
WHERE v.version < b.newest_before
