-- uses: link_nearest_station
SELECT *
FROM observations
WHERE station IN (SELECT meteostation_id FROM link_nearest_station)
