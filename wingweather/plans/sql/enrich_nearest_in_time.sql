-- uses: plan_requests, least_observations
WITH nearest AS (
    SELECT DISTINCT ON (meteostation_id, raw_incidented_at) meteostation_id, raw_incidented_at, o.*
    FROM plan_requests
    JOIN least_observations o ON station = meteostation_id AND observed_at BETWEEN started_at AND ended_at
    ORDER BY meteostation_id, raw_incidented_at,
             abs(date_sub('microsecond', raw_incidented_at, observed_at)), observed_at
)
SELECT index_nr, meteostation_id, raw_incidented_at, observed_at,
       date_sub('second', raw_incidented_at, observed_at) AS offset_seconds, report_type, wnd, vis, tmp
FROM plan_requests
LEFT JOIN nearest USING (meteostation_id, raw_incidented_at)
