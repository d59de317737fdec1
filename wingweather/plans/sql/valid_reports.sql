-- The clean reports of the period, whole, with their incident time.
-- uses: judged_reports
SELECT *,
       incident_date::DATE + to_hours(clock_hour) + to_minutes(clock_minute) AS raw_incidented_at
FROM judged_reports
WHERE reject_reason IS NULL AND incident_date > TIMESTAMP '2018-01-01'
