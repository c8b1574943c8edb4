WITH d AS (
    SELECT batch_id, file_name FROM landing_files
    WHERE file_name LIKE '%.parquet' AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
r AS (SELECT batch_id, file_name, count(*) AS n FROM shipment_records GROUP BY batch_id, file_name)
SELECT b.batch_id,
       (SELECT count(*) FROM d WHERE d.batch_id = b.batch_id)::BIGINT AS data_files,
       (SELECT count(*) FROM d WHERE d.batch_id = b.batch_id
          AND NOT EXISTS (SELECT 1 FROM r WHERE r.batch_id = d.batch_id AND r.file_name = d.file_name))::BIGINT AS empty_files,
       coalesce((SELECT sum(n) FROM r WHERE r.batch_id = b.batch_id), 0)::BIGINT AS row_count,
       coalesce((SELECT sum(n) FROM r WHERE r.batch_id = b.batch_id), 0) > 0 AS has_data
FROM (SELECT DISTINCT batch_id FROM landing_files) b
