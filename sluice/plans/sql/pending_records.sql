WITH pending AS (
    SELECT DISTINCT batch_id FROM landing_files
    WHERE batch_id NOT IN (SELECT batch_id FROM processed_batches WHERE status = 'SUCCESS')
)
SELECT * FROM shipment_records WHERE batch_id IN (SELECT batch_id FROM pending)
