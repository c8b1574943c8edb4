SELECT shipment_id, records, CAST(row_number() OVER (ORDER BY records DESC, shipment_id ASC) AS INTEGER) AS rank
FROM (SELECT shipment_id, count(*)::BIGINT AS records FROM shipment_records WHERE shipment_id IS NOT NULL GROUP BY shipment_id)
ORDER BY records DESC, shipment_id ASC
LIMIT 20
