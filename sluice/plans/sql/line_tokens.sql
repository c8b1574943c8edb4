WITH t AS (
    SELECT file_path, line_no, regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS tokens FROM text_lines
)
SELECT file_path, line_no, CAST(unnest(range(1, len(tokens) + 1)) AS INTEGER) AS token_no, unnest(tokens) AS token
FROM t
