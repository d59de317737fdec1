WITH RECURSIVE positions AS (
    SELECT DISTINCT usaf || wban AS id, lat, lon
    FROM station_catalog
    WHERE id IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND NOT (lat = 0 AND lon = 0)
), adjacent AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other
    FROM positions a
    JOIN positions b ON 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 3
), reachable AS (
    FROM adjacent
    UNION
    SELECT r.id, a.other FROM reachable r JOIN adjacent a ON a.id = r.other
)
SELECT id AS meteostation_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY id
