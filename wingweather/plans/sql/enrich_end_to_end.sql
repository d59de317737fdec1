-- uses: plan_requests, earliest_observations, recorded_observations
SELECT r.*, o.observed_at, o.report_type, o.tmp, coalesce(o.json_data, '{}') AS json_data
FROM plan_requests r
LEFT JOIN earliest_observations USING (meteostation_id, raw_incidented_at)
LEFT JOIN recorded_observations o ON o.station = chosen.station AND o.observed_at = chosen.observed_at
