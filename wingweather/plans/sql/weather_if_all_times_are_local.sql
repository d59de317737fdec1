-- uses: zoned_reports, link_nearest_station, recorded_observations
WITH requests AS (
    SELECT index_nr, meteostation_id, utc_at AS raw_incidented_at,
           utc_at - INTERVAL 30 MINUTE AS started_at, utc_at + INTERVAL 30 MINUTE AS ended_at
    FROM zoned_reports
    JOIN link_nearest_station USING (airport_id)
), chosen AS (
    SELECT DISTINCT ON (meteostation_id, raw_incidented_at) meteostation_id, raw_incidented_at, o.*
    FROM requests
    JOIN recorded_observations o ON station = meteostation_id AND observed_at BETWEEN started_at AND ended_at
    ORDER BY meteostation_id, raw_incidented_at, observed_at
)
SELECT r.*, observed_at, report_type, tmp, coalesce(json_data, '{}') AS json_data
FROM requests r
LEFT JOIN chosen USING (meteostation_id, raw_incidented_at)
