-- uses: site_station_distances
SELECT airport_id, air_lat, air_lon, meteostation_id, station_lat, station_lon, distance,
       row_number() OVER (
           PARTITION BY airport_id
           ORDER BY distance, meteostation_id, air_lat, air_lon, station_lat, station_lon
       ) AS rn
FROM site_station_distances
QUALIFY rn = 1
