SELECT CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_path) AND starts_with(value, chr(65279))
            THEN substr(value, 2) ELSE value END AS value
FROM text_lines
