SELECT shipment_id, CAST(unnest(range(1, len(items) + 1)) AS INTEGER) AS position,
       unnest(items).sku AS sku, unnest(items).qty AS qty
FROM shipment_snapshot WHERE len(items) > 0
UNION ALL
SELECT shipment_id, NULL::INTEGER, NULL::VARCHAR, NULL::BIGINT
FROM shipment_snapshot WHERE items IS NULL OR len(items) = 0
