-- uses: valid_reports, site_station_distances
WITH days AS (
    SELECT DISTINCT airport_id, raw_incidented_at::DATE AS incident_day
    FROM valid_reports
    WHERE airport_id IN (SELECT airport_id FROM airport_sites)
)
SELECT DISTINCT ON (d.airport_id, incident_day) d.airport_id, incident_day, meteostation_id, distance
FROM days d
LEFT JOIN site_station_distances p
    ON p.airport_id = d.airport_id AND incident_day BETWEEN coalesce(begin_at, '-infinity') AND end_at
ORDER BY d.airport_id, incident_day, distance, meteostation_id
