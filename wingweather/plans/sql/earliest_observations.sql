-- For each station and incident time, the first observation in the window.
-- uses: plan_requests, least_observations
SELECT DISTINCT ON (meteostation_id, raw_incidented_at) meteostation_id, raw_incidented_at, o AS chosen
FROM plan_requests
JOIN least_observations o ON station = meteostation_id AND observed_at BETWEEN started_at AND ended_at
ORDER BY meteostation_id, raw_incidented_at, observed_at
