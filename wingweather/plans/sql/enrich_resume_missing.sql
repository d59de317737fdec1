-- uses: requested_reports, earliest_observations
WITH first_run AS (
    FROM requested_reports WHERE lupdate < '2022-01-01'
), second_run AS (
    FROM requested_reports WHERE index_nr NOT IN (SELECT index_nr FROM first_run)
)
SELECT index_nr, meteostation_id, raw_incidented_at, started_at, ended_at, chosen.observed_at, run_no
FROM (SELECT *, 1 AS run_no FROM first_run UNION ALL SELECT *, 2 FROM second_run)
LEFT JOIN earliest_observations USING (meteostation_id, raw_incidented_at)
