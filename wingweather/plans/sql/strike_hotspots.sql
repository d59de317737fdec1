-- uses: airport_sites
WITH RECURSIVE airports AS (
    SELECT DISTINCT ON (airport_id) airport_id AS id, air_lat AS lat, air_lon AS lon,
           sum(report_count) OVER (PARTITION BY airport_id) AS weight
    FROM airport_sites
    ORDER BY airport_id, report_count DESC, air_lat, air_lon
), near AS MATERIALIZED (
    SELECT a.id, b.id AS other, b.weight
    FROM airports a
    JOIN airports b ON 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 25
), density AS (
    SELECT id, sum(weight)::BIGINT AS nearby_reports FROM near GROUP BY id
), near_core AS MATERIALIZED (
    SELECT id, other FROM near WHERE other IN (SELECT id FROM density WHERE nearby_reports >= 50)
), reachable AS (
    FROM near_core
    UNION
    SELECT r.id, n.other FROM reachable r JOIN near_core n ON n.id = r.other
)
SELECT id AS airport_id, nearby_reports,
       CASE WHEN nearby_reports >= 50 THEN 'core' WHEN count(other) > 0 THEN 'border' ELSE 'outside' END
           AS site_role,
       min(other) AS hotspot_id
FROM density
LEFT JOIN reachable USING (id)
GROUP BY id, nearby_reports
