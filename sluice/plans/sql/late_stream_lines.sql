WITH d AS (
    SELECT seq, max(timezone('UTC', event_time)) AS event_time FROM stream_lines
    WHERE event_time IS NOT NULL GROUP BY seq
),
m AS (
    SELECT seq, event_time,
           max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM d
)
SELECT seq, event_time, max_before,
       CAST(floor((epoch_us(max_before) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM m
WHERE epoch_us(max_before) - epoch_us(event_time) > 600 * 1000000
