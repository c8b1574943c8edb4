WITH f AS (SELECT DISTINCT batch_id FROM landing_files),
g AS (SELECT batch_id, bool_or(status = 'SUCCESS') AS ok FROM processed_batches GROUP BY batch_id)
SELECT coalesce(f.batch_id, g.batch_id) AS batch_id,
       f.batch_id IS NOT NULL AS in_landing,
       g.batch_id IS NOT NULL AS in_log,
       CASE WHEN f.batch_id IS NULL THEN 'GONE' WHEN g.ok THEN 'DONE'
            WHEN g.batch_id IS NULL THEN 'NEW' ELSE 'RETRY' END AS state
FROM f FULL OUTER JOIN g ON f.batch_id = g.batch_id
