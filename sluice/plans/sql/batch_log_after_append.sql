WITH pending AS (
    SELECT DISTINCT batch_id FROM landing_files
    WHERE batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS')
)
SELECT batch_id, timezone('UTC', processed_timestamp) AS processed_timestamp, status, run_id FROM processed_batches
UNION ALL
SELECT batch_id, (SELECT timezone('UTC', max(modified_at)) FROM landing_files) AS processed_timestamp, 'SUCCESS' AS status, (SELECT coalesce(max(run_id), 0) + 1 FROM processed_batches)::BIGINT AS run_id FROM pending
