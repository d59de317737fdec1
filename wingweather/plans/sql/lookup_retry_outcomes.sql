-- uses: judged_replies
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY station, started_at, ended_at ORDER BY reply_id) AS attempt
    FROM judged_replies
), successes AS (
    SELECT DISTINCT ON (station, started_at, ended_at) *
    FROM attempts
    WHERE attempt <= 3 AND records IS NOT NULL
    ORDER BY station, started_at, ended_at, attempt
)
SELECT station, started_at, ended_at,
       CASE WHEN len(records) > 0 THEN 'ok' WHEN len(records) = 0 THEN 'empty' ELSE 'failed' END AS status,
       coalesce(attempt, 3)::INT AS attempts, reply_id, len(records)::INT AS record_count
FROM (SELECT DISTINCT station, started_at, ended_at FROM service_replies)
LEFT JOIN successes USING (station, started_at, ended_at)
