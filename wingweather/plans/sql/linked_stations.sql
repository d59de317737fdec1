-- uses: link_nearest_station
SELECT meteostation_id, count(*) AS airport_count
FROM link_nearest_station
GROUP BY ALL
