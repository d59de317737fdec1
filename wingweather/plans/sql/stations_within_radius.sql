-- uses: site_station_distances
SELECT airport_id, meteostation_id, min(distance_km) AS distance_km
FROM site_station_distances p
WHERE p.distance_km <= 25
GROUP BY ALL
