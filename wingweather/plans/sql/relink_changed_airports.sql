-- uses: link_nearest_station, requested_reports, refreshed_catalog
WITH new_links AS (
{{link_nearest_station: station_catalog=refreshed_catalog}}
), new_weather AS (
{{earliest_observations: link_nearest_station=new_links}}
), changes AS (
    SELECT airport_id,
           CASE
               WHEN n.meteostation_id IS DISTINCT FROM o.meteostation_id THEN 'relinked'
               WHEN n.station_lat <> o.station_lat OR n.station_lon <> o.station_lon THEN 'moved'
           END AS change_kind,
           o.meteostation_id AS old_station, n.meteostation_id AS new_station, n.station_lat, n.station_lon
    FROM link_nearest_station o
    LEFT JOIN new_links n USING (airport_id)
)
SELECT c.*, index_nr, r.raw_incidented_at, chosen.observed_at, chosen.tmp
FROM changes c
LEFT JOIN requested_reports r ON r.airport_id = c.airport_id AND change_kind = 'relinked'
LEFT JOIN new_weather w ON w.meteostation_id = new_station AND w.raw_incidented_at = r.raw_incidented_at
WHERE change_kind IS NOT NULL
