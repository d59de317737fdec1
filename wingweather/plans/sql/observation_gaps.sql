WITH steps AS (
    SELECT station, lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS last_before,
           observed_at AS first_after
    FROM observations
    WHERE station IS NOT NULL AND observed_at IS NOT NULL
)
SELECT *, date_sub('second', last_before, first_after) AS gap_seconds
FROM steps
WHERE first_after > last_before + INTERVAL 3 HOUR
