-- uses: plan_requests
SELECT index_nr, meteostation_id, raw_incidented_at, observed_at,
       date_sub('second', raw_incidented_at, observed_at) AS offset_seconds, report_type, wnd, vis, tmp
FROM plan_requests
JOIN observations ON station = meteostation_id AND observed_at BETWEEN started_at AND ended_at
