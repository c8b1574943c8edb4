WITH t AS (SELECT file_path, regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS tokens FROM text_lines)
SELECT (SELECT count(DISTINCT file_path) FROM t)::BIGINT AS files,
       (SELECT count(*) FROM t)::BIGINT AS lines,
       (SELECT count(*) FROM t WHERE len(tokens) = 0)::BIGINT AS blank_lines,
       (SELECT coalesce(sum(len(tokens)), 0) FROM t)::BIGINT AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(tokens) AS w FROM t))::BIGINT AS distinct_words
