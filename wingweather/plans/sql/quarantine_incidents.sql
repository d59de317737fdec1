-- uses: judged_reports
SELECT index_nr, incident_date, time_text, reject_reason
FROM judged_reports
WHERE reject_reason IS NOT NULL
