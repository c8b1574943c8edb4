SELECT DISTINCT l.batch_id,
       coalesce((SELECT bool_or(p.status = 'FAILED') FROM processed_batches p WHERE p.batch_id = l.batch_id), false) AS ever_failed
FROM landing_files l
WHERE l.batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS')
