-- uses: plan_requests, least_observations
SELECT index_nr, meteostation_id, raw_incidented_at, observed_at,
       date_sub('second', observed_at, raw_incidented_at) AS age_seconds, report_type, wnd, vis, tmp
FROM plan_requests
ASOF LEFT JOIN least_observations ON station = meteostation_id AND raw_incidented_at >= observed_at
