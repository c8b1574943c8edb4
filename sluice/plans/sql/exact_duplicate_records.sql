SELECT batch_id, seq, shipment_id, count(*)::BIGINT AS copies
FROM shipment_records
GROUP BY batch_id, file_name, shipment_id, shipment_last_modified_datetime, seq, status, carrier, origin, destination, weight, fragile, items, notes
HAVING count(*) >= 2
