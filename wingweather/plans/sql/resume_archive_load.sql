-- uses: archive_outcomes
WITH earlier AS (
    SELECT src AS file_name, count(*) AS loads, max(loaded_at) AS last_loaded_at
    FROM load_log
    GROUP BY ALL
)
SELECT file_name, coalesce(loads, 0) AS earlier_loads, last_loaded_at,
       if(loads > 0, 'skipped', status) AS status, if(loads > 0, 0, row_count) AS row_count
FROM archive_outcomes
LEFT JOIN earlier USING (file_name)
