-- uses: judged_reports
SELECT index_nr, incident_date, time_text
FROM judged_reports
WHERE reject_reason = 'bad_format'
