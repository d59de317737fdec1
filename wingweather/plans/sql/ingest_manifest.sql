-- uses: archive_outcomes
WITH listed AS (
    SELECT pieces[7] || '-' || pieces[8] AS file_name, count(*) AS line_count
    FROM (SELECT string_split(trim(url, ' '), '/') AS pieces FROM manifest_lines)
    WHERE pieces[7] <> '' AND pieces[8] <> ''
    GROUP BY ALL
)
SELECT file_name, line_count, coalesce(status, 'missing') AS status, coalesce(row_count, 0) AS row_count
FROM listed
LEFT JOIN archive_outcomes USING (file_name)
