-- uses: plan_requests
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY raw_incidented_at, index_nr, meteostation_id) - 1 AS number
    FROM plan_requests
)
SELECT number // 64 AS batch_no, (number % 64)::INT AS batch_index, index_nr, raw_incidented_at,
       meteostation_id AS stations,
       strftime(started_at, '%Y-%m-%dT%H:%M:%S') AS start_date,
       strftime(ended_at, '%Y-%m-%dT%H:%M:%S') AS end_date,
       'global-hourly' AS dataset, 'json' AS reply_format
FROM numbered
