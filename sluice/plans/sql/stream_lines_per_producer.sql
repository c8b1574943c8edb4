SELECT producer, count(*)::BIGINT AS lines FROM stream_lines GROUP BY producer
