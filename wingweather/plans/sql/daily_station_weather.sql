-- uses: decode_observations
SELECT station, observed_at::DATE AS observed_day, count(*) AS record_count,
       count(DISTINCT hour(observed_at))::INT AS hour_count,
       min(temp_c) AS min_temp_c, avg(temp_c) AS mean_temp_c, max(temp_c) AS max_temp_c,
       max(wind_ms) AS max_wind_ms, min(visibility_m) AS min_visibility_m
FROM (SELECT DISTINCT * FROM decode_observations)
GROUP BY ALL
