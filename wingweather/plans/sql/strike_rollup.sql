WITH levels AS (
    SELECT *, unnest(['total', 'year', 'state', 'airport']) AS grain, unnest([0, 1, 2, 3]) AS depth
    FROM strike_reports
), per_report AS (
    SELECT grain, if(depth >= 1, year(incident_date), NULL)::INT AS report_year,
           if(depth >= 2, state_code, NULL) AS state_code, if(depth >= 3, airport_id, NULL) AS airport_id,
           index_nr, count(*) AS copies, bool_or(indicated_damage = 1) AS damaged,
           max(cost_repairs) FILTER (NOT isnan(cost_repairs)) AS cost
    FROM levels
    GROUP BY ALL
)
SELECT grain, report_year, state_code, airport_id, sum(copies)::BIGINT AS row_count,
       count(*) AS report_count, count(*) FILTER (damaged) AS damaged_count,
       coalesce(sum(cost), 0) AS repair_cost
FROM per_report
GROUP BY ALL
UNION ALL
SELECT 'total', NULL, NULL, NULL, 0, 0, 0, 0 WHERE NOT EXISTS (FROM strike_reports)
