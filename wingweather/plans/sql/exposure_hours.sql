-- The observed hours of the linked stations, with the strikes in each.
-- uses: station_hours, linked_stations, plan_requests
SELECT h.*, count(index_nr) AS strike_count
FROM station_hours h
LEFT JOIN plan_requests ON meteostation_id = station AND date_trunc('hour', raw_incidented_at) = hour_at
WHERE station IN (SELECT meteostation_id FROM linked_stations)
GROUP BY ALL
