-- uses: plan_requests
WITH openings AS (
    SELECT DISTINCT meteostation_id, started_at
    FROM plan_requests r
    WHERE NOT EXISTS (
        FROM plan_requests e
        WHERE e.meteostation_id = r.meteostation_id AND e.started_at < r.started_at AND e.ended_at >= r.started_at
    )
)
SELECT r.meteostation_id, o.started_at, max(r.ended_at) AS ended_at, count(*) AS request_count
FROM plan_requests r
ASOF JOIN openings o ON o.meteostation_id = r.meteostation_id AND r.started_at >= o.started_at
GROUP BY ALL
