-- uses: plan_requests
SELECT meteostation_id, min(raw_incidented_at) AS first_at, max(raw_incidented_at) AS last_at,
       count(*) AS request_count, (year(last_at) - year(first_at) + 1)::INT AS year_count
FROM plan_requests
GROUP BY meteostation_id
