WITH marked AS (
    SELECT *, if(loaded_at <= lag(loaded_at) OVER (ORDER BY loaded_at) + INTERVAL 60 MINUTE, 0, 1) AS starts
    FROM load_log
    WHERE loaded_at IS NOT NULL
)
SELECT run_no, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) AS load_count, count(DISTINCT src) AS file_count,
       date_sub('microsecond', first_loaded_at, last_loaded_at) / 6e7 AS load_duration
FROM (SELECT *, (sum(starts) OVER (ORDER BY loaded_at))::BIGINT AS run_no FROM marked)
GROUP BY run_no
