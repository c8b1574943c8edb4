WITH e AS (SELECT DISTINCT batch_id, processed_timestamp, status, run_id FROM processed_batches)
SELECT batch_id,
       bool_or(status = 'SUCCESS') AS succeeded,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failures,
       arg_max(status, (processed_timestamp, status = 'SUCCESS')) AS last_status,
       timezone('UTC', max(processed_timestamp)) AS last_processed
FROM e
GROUP BY batch_id
