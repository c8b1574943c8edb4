SELECT seq, timezone('UTC', event_time) AS event_time, producer, value FROM stream_lines
