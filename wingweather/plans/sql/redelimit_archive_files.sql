-- uses: archive_lines
SELECT file_name, line_no,
       array_to_string(list_transform(
           list_resize(fields, 16, ''),
           lambda f: if(regexp_matches(f, '[;"]'), '"' || replace(f, '"', '""') || '"', f)
       ), ';') AS line_text
FROM archive_lines
