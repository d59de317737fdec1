-- uses: site_station_distances
WITH first_seen AS (
    SELECT airport_id, latitude AS air_lat, longitude AS air_lon,
           min(if(lupdate < '2022-01-01', 1, 2)) AS run_no
    FROM strike_reports
    GROUP BY ALL
)
SELECT DISTINCT ON (airport_id)
       airport_id, air_lat, air_lon, meteostation_id, station_lat, station_lon, distance,
       1::BIGINT AS rn, run_no
FROM site_station_distances
JOIN first_seen USING (airport_id, air_lat, air_lon)
ORDER BY airport_id, run_no, distance, meteostation_id, air_lat, air_lon, station_lat, station_lon
