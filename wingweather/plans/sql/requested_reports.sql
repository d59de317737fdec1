-- The valid reports that have a link, whole, with their station and window.
-- uses: valid_reports, link_nearest_station
SELECT r.*, meteostation_id,
       raw_incidented_at - INTERVAL 30 MINUTE AS started_at,
       raw_incidented_at + INTERVAL 30 MINUTE AS ended_at
FROM valid_reports r
JOIN link_nearest_station USING (airport_id)
WHERE raw_incidented_at > TIMESTAMP '2018-01-01'
