-- uses: least_observations
WITH hours AS (
    SELECT DISTINCT ON (station, hour_at)
           station, date_trunc('hour', observed_at + INTERVAL 30 MINUTE) AS hour_at,
           observed_at, wnd, vis, tmp
    FROM least_observations
    ORDER BY station, hour_at, abs(date_sub('microsecond', hour_at, observed_at)), observed_at
), repeated AS (
    SELECT *, unnest([0, 1, 2, 3]) AS step, max(hour_at) OVER (PARTITION BY station) AS last_hour
    FROM hours
), shifted AS (
    SELECT * REPLACE (hour_at + to_hours(step) AS hour_at) FROM repeated
)
SELECT DISTINCT ON (station, hour_at) station, hour_at, observed_at, wnd, vis, tmp, step > 0 AS carried
FROM shifted
WHERE hour_at <= last_hour
ORDER BY station, hour_at, step
