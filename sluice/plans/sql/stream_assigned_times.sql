SELECT seq, value,
       TIMESTAMP '2024-01-01 00:00:00' + to_seconds(dense_rank() OVER (ORDER BY seq) - 1) AS assigned_time
FROM stream_lines
