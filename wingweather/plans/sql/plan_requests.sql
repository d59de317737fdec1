-- uses: requested_reports
SELECT index_nr, meteostation_id, raw_incidented_at, started_at, ended_at
FROM requested_reports
