-- uses: plan_requests, decode_observations
WITH summaries AS (
    SELECT meteostation_id, raw_incidented_at, count(DISTINCT observed_at) AS time_count,
           min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, max(wind_ms) AS max_wind_ms,
           min(visibility_m) AS min_visibility_m, min(ceiling_m) AS min_ceiling_m
    FROM plan_requests
    LEFT JOIN decode_observations
        ON station = meteostation_id
        AND observed_at BETWEEN raw_incidented_at - INTERVAL 6 HOUR AND raw_incidented_at
    GROUP BY ALL
)
SELECT index_nr, s.*
FROM plan_requests
JOIN summaries s USING (meteostation_id, raw_incidented_at)
