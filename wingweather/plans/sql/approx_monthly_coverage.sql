WITH dated AS (
    SELECT station, observed_at, date_trunc('month', observed_at)::DATE AS month_start
    FROM observations
    WHERE station IS NOT NULL AND observed_at IS NOT NULL
)
SELECT month_start, count(*) AS row_count, count(DISTINCT station) AS station_estimate,
       count(DISTINCT (station, date_trunc('hour', observed_at))) AS station_hour_estimate,
       (SELECT count(DISTINCT e.station) FROM dated e WHERE e.month_start <= d.month_start)
           AS stations_so_far_estimate
FROM dated d
GROUP BY month_start
