WITH latest AS (
    SELECT DISTINCT ON (station) station, observed_at, latitude, longitude
    FROM observations
    WHERE station IS NOT NULL AND observed_at IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    ORDER BY station, observed_at DESC, latitude, longitude
), measured AS (
    SELECT l.*,
           min(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))))
               FILTER (lat IS NOT NULL) AS distance_km
    FROM latest l
    LEFT JOIN station_catalog ON usaf || wban = station AND NOT isnan(lat) AND NOT isnan(lon)
    GROUP BY ALL
)
SELECT *, if(distance_km IS NULL, 'unlocated', 'elsewhere') AS finding
FROM measured
WHERE distance_km IS NULL OR distance_km > 1
