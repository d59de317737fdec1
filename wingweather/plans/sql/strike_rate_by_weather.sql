-- uses: exposure_hours
SELECT CASE WHEN wind_ms < 3 THEN 'light' WHEN wind_ms < 6 THEN 'moderate' WHEN wind_ms < 9 THEN 'fresh'
            WHEN wind_ms >= 9 THEN 'strong' ELSE 'unknown' END AS wind_class,
       CASE WHEN visibility_m < 1600 THEN 'poor' WHEN visibility_m < 8000 THEN 'reduced'
            WHEN visibility_m >= 8000 THEN 'good' ELSE 'unknown' END AS visibility_class,
       count(*) AS station_hours, sum(h.strike_count)::BIGINT AS strike_count,
       1000 * sum(h.strike_count) / count(*) AS strikes_per_1000_hours
FROM exposure_hours h
GROUP BY ALL
