SELECT file_path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 0)::BIGINT AS blank_lines,
       sum(len(regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')))::BIGINT AS tokens,
       sum(length(value))::BIGINT AS chars,
       (sum(strlen(value)) + count(*))::BIGINT AS bytes
FROM text_lines
GROUP BY file_path
