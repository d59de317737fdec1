-- The record with the earliest valid DATE of each reply that has one.
-- uses: judged_replies, parse_service_replies
SELECT DISTINCT ON (reply_id) reply_id, observed_at, tmp, records[record_no]::VARCHAR AS record
FROM parse_service_replies
JOIN judged_replies USING (reply_id)
WHERE observed_at IS NOT NULL
ORDER BY reply_id, observed_at, record_no
