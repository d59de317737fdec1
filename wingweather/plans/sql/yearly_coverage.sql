SELECT year(moment)::INT AS calendar_year,
       count(*) FILTER (is_incident) AS incident_count,
       count(*) FILTER (NOT is_incident) AS observation_count,
       incident_count / nullif(observation_count, 0) AS incidents_per_observation
FROM (
    SELECT incident_date AS moment, true AS is_incident FROM strike_reports
    UNION ALL
    SELECT observed_at, false FROM observations
)
WHERE moment IS NOT NULL
GROUP BY calendar_year
