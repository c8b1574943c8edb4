SELECT shipment_id, timezone('UTC', shipment_last_modified_datetime) AS shipment_last_modified_datetime,
       seq, status, carrier, origin, destination, weight, fragile, items, notes
FROM shipment_snapshot
ORDER BY shipment_id
LIMIT 20
