WITH read_back AS (
    SELECT CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_path) AND starts_with(value, chr(65279))
                THEN substr(value, 2) ELSE value END AS value
    FROM text_lines
)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM read_back)
GROUP BY word
