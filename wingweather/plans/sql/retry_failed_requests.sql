-- uses: enrich_from_service, judged_replies, chosen_records
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station, started_at, ended_at ORDER BY reply_id) AS attempt
    FROM judged_replies
), recoveries AS (
    SELECT DISTINCT ON (station, started_at, ended_at) *, station AS meteostation_id
    FROM numbered
    LEFT JOIN chosen_records USING (reply_id)
    WHERE attempt BETWEEN 4 AND 6 AND records IS NOT NULL
    ORDER BY station, started_at, ended_at, attempt
)
SELECT *, false AS retried FROM enrich_from_service WHERE status <> 'failed'
UNION ALL
SELECT index_nr, meteostation_id, raw_incidented_at, started_at, ended_at,
       CASE WHEN len(records) > 0 THEN 'ok' WHEN len(records) = 0 THEN 'empty' ELSE 'failed' END,
       coalesce(attempt, 6)::INT, r.observed_at, r.tmp,
       if(records IS NULL, NULL, coalesce(record, '{}')), true
FROM enrich_from_service
LEFT JOIN recoveries r USING (meteostation_id, started_at, ended_at)
WHERE status = 'failed'
