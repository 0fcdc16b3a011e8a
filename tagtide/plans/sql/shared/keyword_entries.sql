SELECT file_name, lower(trim(piece, ' ' || chr(9))) AS keyword
FROM (SELECT file_name, unnest(regexp_split_to_array(line_text, '[,\r\n]')) AS piece FROM keyword_lines)
WHERE keyword <> ''
