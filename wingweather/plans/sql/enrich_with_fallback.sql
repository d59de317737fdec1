-- uses: requested_reports, rank_nearest_stations, least_observations
WITH best AS (
    SELECT DISTINCT ON (airport_id, raw_incidented_at)
           airport_id, raw_incidented_at, station, rn, observed_at, tmp
    FROM requested_reports
    JOIN rank_nearest_stations k USING (airport_id)
    JOIN least_observations ON station = k.meteostation_id AND observed_at BETWEEN started_at AND ended_at
    ORDER BY airport_id, raw_incidented_at, rn, observed_at
)
SELECT index_nr, airport_id, raw_incidented_at, station AS meteostation_id, rn AS station_rank,
       observed_at, tmp
FROM requested_reports
LEFT JOIN best USING (airport_id, raw_incidented_at)
