-- uses: judged_reports
WITH counts AS (
    SELECT year(incident_date)::INT AS report_year, coalesce(reject_reason, 'clean') AS verdict,
           count(*) AS report_count
    FROM judged_reports
    GROUP BY ALL
)
SELECT *, report_count / sum(report_count) OVER (PARTITION BY report_year) AS year_share
FROM counts
