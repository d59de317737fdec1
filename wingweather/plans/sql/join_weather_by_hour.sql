-- uses: stage_incidents, link_nearest_station
SELECT index_nr, airport_id, incidented_at, meteostation_id, observed_at, report_type, tmp
FROM stage_incidents
LEFT JOIN link_nearest_station USING (airport_id)
LEFT JOIN observations ON station = meteostation_id AND observed_at = incidented_at
