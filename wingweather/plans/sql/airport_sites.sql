SELECT airport_id, latitude AS air_lat, longitude AS air_lon, count(*) AS report_count,
       count(*) OVER (PARTITION BY airport_id) AS site_count
FROM strike_reports
WHERE airport_id IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY airport_id, latitude, longitude
