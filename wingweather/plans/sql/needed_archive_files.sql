-- uses: plan_requests
WITH needed AS (
    SELECT meteostation_id, file_year::INT AS file_year,
           file_year || '-' || meteostation_id || '.csv' AS file_name, count(*) AS request_count
    FROM (
        SELECT meteostation_id, unnest(list_distinct([year(started_at), year(ended_at)])) AS file_year
        FROM plan_requests
    )
    GROUP BY ALL
)
SELECT *, file_name IN (SELECT file_name FROM archive_files) AS in_archive,
       file_name IN (SELECT src FROM load_log) AS already_loaded
FROM needed
