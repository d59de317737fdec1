-- uses: plan_requests, decode_observations
WITH readings AS (
    SELECT station, observed_at, avg(DISTINCT temp_c) AS reading
    FROM decode_observations
    WHERE temp_c IS NOT NULL
    GROUP BY ALL
)
SELECT index_nr, meteostation_id, raw_incidented_at,
       if(b.observed_at >= raw_incidented_at - INTERVAL 3 HOUR, b.observed_at, NULL) AS before_at,
       if(a.observed_at <= raw_incidented_at + INTERVAL 3 HOUR, a.observed_at, NULL) AS after_at,
       if(before_at = after_at, b.reading,
          b.reading + (a.reading - b.reading) * date_sub('microsecond', before_at, raw_incidented_at)
                      / date_sub('microsecond', before_at, after_at)) AS temp_c
FROM plan_requests
ASOF LEFT JOIN readings b ON b.station = meteostation_id AND raw_incidented_at >= b.observed_at
ASOF LEFT JOIN readings a ON a.station = meteostation_id AND raw_incidented_at <= a.observed_at
