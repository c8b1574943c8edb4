WITH t AS (SELECT regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS tokens FROM text_lines),
pairs AS (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM t)
SELECT tokens[i] AS first, tokens[i + 1] AS second, count(*)::BIGINT AS count
FROM pairs
GROUP BY first, second
