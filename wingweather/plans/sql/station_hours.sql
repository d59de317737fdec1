-- Each station's clock hours that have a record, with the greatest or least of each measure.
-- uses: decode_observations
SELECT station, date_trunc('hour', observed_at) AS hour_at, max(temp_c) AS temp_c, max(dew_c) AS dew_c,
       max(wind_ms) AS wind_ms, min(visibility_m) AS visibility_m
FROM decode_observations
GROUP BY ALL
