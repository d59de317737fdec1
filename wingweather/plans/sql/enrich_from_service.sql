-- uses: plan_requests, lookup_retry_outcomes, chosen_records
SELECT r.*, coalesce(status, 'failed') AS status, coalesce(attempts, 3) AS attempts, observed_at, tmp,
       if(o.reply_id IS NULL, NULL, coalesce(record, '{}')) AS json_data
FROM plan_requests r
LEFT JOIN lookup_retry_outcomes o
    ON o.station = r.meteostation_id AND o.started_at = r.started_at AND o.ended_at = r.ended_at
LEFT JOIN chosen_records c ON c.reply_id = o.reply_id
