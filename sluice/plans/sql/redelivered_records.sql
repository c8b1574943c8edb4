SELECT seq, shipment_id, count(DISTINCT batch_id)::BIGINT AS folders,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM shipment_records
GROUP BY shipment_id, shipment_last_modified_datetime, seq, status, carrier, origin, destination, weight, fragile, items, notes
HAVING count(DISTINCT batch_id) >= 2
