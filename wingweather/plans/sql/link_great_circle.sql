-- uses: site_station_distances
SELECT DISTINCT ON (airport_id)
       airport_id, air_lat, air_lon, meteostation_id, station_lat, station_lon, distance_km
FROM site_station_distances
ORDER BY airport_id, distance_km, meteostation_id, air_lat, air_lon, station_lat, station_lon
