-- One row per data line of an accepted file and distinct column of its header.
-- uses: archive_lines, accepted_headers
WITH cells AS (
    SELECT file_name, line_no, name, fields[list_position(header, name)] AS field
    FROM (SELECT *, unnest(list_distinct(header)) AS name FROM accepted_headers)
    JOIN archive_lines USING (file_name)
    WHERE line_no > 1
)
SELECT file_name, line_no, name, if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, field) AS text
FROM cells
