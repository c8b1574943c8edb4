SELECT seq, timezone('UTC', event_time) AS event_time, producer, value FROM stream_lines
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY event_time, producer, value) = 1
