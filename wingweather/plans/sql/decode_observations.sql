-- uses: measured_observations
SELECT observation.station, observation.observed_at, observation.report_type, * EXCLUDE (observation)
FROM measured_observations
