-- What loading each archive file comes to.
-- uses: accepted_headers, load_archive_files
SELECT f.file_name, if(h.file_name IS NULL, 'rejected', 'loaded') AS status,
       count(o.file_name) AS row_count, min(observed_at) AS first_at, max(observed_at) AS last_at
FROM archive_files f
LEFT JOIN accepted_headers h ON h.file_name = f.file_name
LEFT JOIN load_archive_files o ON o.file_name = f.file_name
GROUP BY ALL
