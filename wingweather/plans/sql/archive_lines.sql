-- The non-empty lines of every archive file, numbered from 1 and split into unquoted fields.
WITH split AS (
    SELECT file_name, list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: l <> '') AS lines
    FROM archive_files
), numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM split
)
SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
       ) AS fields
FROM numbered
