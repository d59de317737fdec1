-- uses: valid_reports, link_nearest_station, earliest_observations, measured_observations
SELECT index_nr, r.airport_id, raw_incidented_at, aircraft, phase_of_flight, species_id,
       indicated_damage, cost_repairs, meteostation_id, chosen.observed_at, m.* EXCLUDE (observation)
FROM valid_reports r
LEFT JOIN link_nearest_station l ON l.airport_id = r.airport_id AND raw_incidented_at > TIMESTAMP '2018-01-01'
LEFT JOIN earliest_observations USING (meteostation_id, raw_incidented_at)
LEFT JOIN (SELECT DISTINCT * FROM measured_observations) m ON m.observation IS NOT DISTINCT FROM chosen
