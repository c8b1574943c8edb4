SELECT status, count(*)::BIGINT AS count FROM shipment_records GROUP BY status
