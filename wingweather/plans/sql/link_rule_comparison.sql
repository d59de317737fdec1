-- uses: link_nearest_station, link_nearest_station_banded, link_great_circle
SELECT p.airport_id,
       p.meteostation_id AS plain_station,
       b.meteostation_id AS banded_station,
       s.meteostation_id AS sphere_station,
       (plain_station = banded_station AND plain_station = sphere_station) IS TRUE AS all_agree,
       2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.station_lat - p.air_lat) / 2), 2)
           + cos(radians(p.air_lat)) * cos(radians(p.station_lat))
             * pow(sin(radians(p.station_lon - p.air_lon) / 2), 2)))) AS plain_km,
       s.distance_km AS sphere_km,
       (SELECT count(*) FROM strike_reports r WHERE r.airport_id = p.airport_id) AS report_count
FROM link_nearest_station p
LEFT JOIN link_nearest_station_banded b ON b.airport_id = p.airport_id
JOIN link_great_circle s ON s.airport_id = p.airport_id
