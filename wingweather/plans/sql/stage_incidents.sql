-- uses: valid_reports
SELECT index_nr, airport_id, raw_incidented_at,
       date_trunc('hour', raw_incidented_at + INTERVAL 30 MINUTE) AS incidented_at
FROM valid_reports
