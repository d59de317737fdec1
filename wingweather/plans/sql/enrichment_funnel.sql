-- uses: judged_reports, link_nearest_station, earliest_observations
WITH timed AS (
    SELECT incident_date, airport_id, reject_reason,
           CASE WHEN reject_reason IS NULL
               THEN incident_date::DATE + to_hours(clock_hour) + to_minutes(clock_minute)
           END AS raw_incidented_at
    FROM judged_reports
), outcomes AS (
    SELECT year(incident_date)::INT AS report_year,
           CASE
               WHEN (incident_date > TIMESTAMP '2018-01-01') IS NOT TRUE THEN 'out_of_period'
               WHEN reject_reason IS NOT NULL THEN 'bad_time'
               WHEN meteostation_id IS NULL OR raw_incidented_at <= TIMESTAMP '2018-01-01' THEN 'no_request'
               WHEN meteostation_id NOT IN (SELECT station FROM least_observations) THEN 'silent_station'
               WHEN chosen IS NULL THEN 'empty_window'
               ELSE 'enriched'
           END AS outcome
    FROM timed
    LEFT JOIN link_nearest_station USING (airport_id)
    LEFT JOIN earliest_observations USING (meteostation_id, raw_incidented_at)
)
SELECT report_year, outcome, count(*) AS report_count
FROM outcomes
GROUP BY ALL
