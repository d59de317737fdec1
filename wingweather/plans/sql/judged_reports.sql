-- Every report with the hour and minute of its time, and the reason for rejecting it, if any.
SELECT *,
       try_cast(regexp_extract(time_text, '^[\s\v]*([0-9]+):([0-9]+)', 1) AS BIGINT) AS clock_hour,
       try_cast(regexp_extract(time_text, '^[\s\v]*([0-9]+):([0-9]+)', 2) AS BIGINT) AS clock_minute,
       CASE
           WHEN time_text IS NULL THEN 'missing_time'
           WHEN NOT regexp_matches(time_text, '[01][0-9]:[0-5][0-9]$|^2[0-3]:[0-5][0-9]') THEN 'bad_format'
           WHEN (clock_hour <= 23 AND clock_minute <= 59) IS NOT TRUE THEN 'unparseable'
           WHEN incident_date IS NULL THEN 'missing_date'
       END AS reject_reason
FROM strike_reports
