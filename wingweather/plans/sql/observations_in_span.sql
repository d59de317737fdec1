-- uses: station_incident_span
SELECT o.*
FROM observations o
JOIN station_incident_span
    ON station = meteostation_id
    AND observed_at BETWEEN first_at - INTERVAL 30 MINUTE AND last_at + INTERVAL 30 MINUTE
