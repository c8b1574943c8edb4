WITH i AS (SELECT shipment_id, unnest(items) AS item FROM shipment_snapshot)
SELECT item.sku AS sku, count(DISTINCT shipment_id)::BIGINT AS shipments, count(*)::BIGINT AS item_lines,
       sum(item.qty)::BIGINT AS total_qty
FROM i
GROUP BY item.sku
