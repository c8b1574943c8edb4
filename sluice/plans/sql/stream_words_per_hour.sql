SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, word, count(*) AS count
FROM (
    SELECT event_time, unnest(regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
    FROM stream_lines
)
GROUP BY ALL
