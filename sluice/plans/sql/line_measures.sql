SELECT file_path, line_no, length(value)::BIGINT AS chars, strlen(value)::BIGINT AS utf8_bytes,
       len(regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS tokens,
       len(regexp_extract_all(value, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 0 AS blank
FROM text_lines
