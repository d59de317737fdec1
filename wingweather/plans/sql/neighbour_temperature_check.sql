-- uses: clean_stations, station_hours
WITH positions AS (
    SELECT DISTINCT ON (meteostation_id) meteostation_id AS id, lat, lon
    FROM clean_stations
    WHERE meteostation_id IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    ORDER BY meteostation_id, lat, lon
), neighbours AS (
    SELECT a.id, b.id AS other
    FROM positions a
    JOIN positions b ON a.id <> b.id
    WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 25
), compared AS (
    SELECT own.station, own.temp_c - list_sort(list(near.temp_c))[(count(*) + 1) // 2] AS difference
    FROM station_hours own
    JOIN neighbours ON id = own.station
    JOIN station_hours near ON near.station = other AND near.hour_at = own.hour_at
    WHERE own.temp_c IS NOT NULL AND near.temp_c IS NOT NULL
    GROUP BY own.station, own.hour_at, own.temp_c
    HAVING count(*) >= 2
)
SELECT station, count(*) AS hours_compared,
       count(*) FILTER (abs(round(difference * 10)) > 50) AS hours_off,
       avg(difference) AS mean_difference_c
FROM compared
GROUP BY station
