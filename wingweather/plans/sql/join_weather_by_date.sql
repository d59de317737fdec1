-- uses: link_nearest_station
SELECT airport_id, incident_date AS incidented_at, index_nr, observed_at AS dated_at
FROM strike_reports
LEFT JOIN link_nearest_station USING (airport_id)
LEFT JOIN observations ON station = meteostation_id AND observed_at = incident_date
WHERE incident_date > TIMESTAMP '2018-01-01'
