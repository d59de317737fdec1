-- uses: site_station_distances
WITH closest AS (
    SELECT airport_id, meteostation_id, min(distance) AS distance
    FROM site_station_distances
    GROUP BY ALL
)
SELECT airport_id, row_number() OVER (PARTITION BY airport_id ORDER BY distance, meteostation_id) AS rn,
       meteostation_id, distance
FROM closest
QUALIFY rn <= 3
