WITH positions AS (
    SELECT DISTINCT ON (station, observed_at) station, observed_at, latitude, longitude
    FROM observations
    WHERE station IS NOT NULL AND observed_at IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    ORDER BY station, observed_at, latitude, longitude
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY observed_at)
              - row_number() OVER (PARTITION BY station, latitude, longitude ORDER BY observed_at) AS island
    FROM positions
), stays AS (
    SELECT station, latitude, longitude, min(observed_at) AS valid_from, count(*) AS time_count
    FROM islands
    GROUP BY station, latitude, longitude, island
)
SELECT station, valid_from, lead(valid_from) OVER (PARTITION BY station ORDER BY valid_from) AS valid_to,
       latitude, longitude, time_count
FROM stays
