-- Both distances from every site to every usable station.
-- uses: airport_sites, clean_stations
SELECT airport_id, air_lat, air_lon, meteostation_id, lat AS station_lat, lon AS station_lon,
       sqrt(pow(69.1e0 * (radians(air_lat) - radians(lat)), 2)
            + pow(69.1e0 * (radians(lon) - radians(air_lon)) * cos(radians(air_lat) / 57.3e0), 2)) AS distance,
       2 * 6371 * asin(least(1, sqrt(pow(sin(radians(lat - air_lat) / 2), 2)
           + cos(radians(air_lat)) * cos(radians(lat)) * pow(sin(radians(lon - air_lon) / 2), 2)))) AS distance_km,
       begin_at, end_at
FROM airport_sites
JOIN clean_stations ON meteostation_id IS NOT NULL
