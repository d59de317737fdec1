-- uses: lookup_retry_outcomes, judged_replies, parse_service_replies
WITH windows AS (
    SELECT station, started_at, ended_at, reply_id FROM lookup_retry_outcomes WHERE status <> 'failed'
), served AS (
    SELECT reply_id, observed_at, coalesce(records[record_no] ->> 'REPORT_TYPE', '') AS kind,
           list(records[record_no] ->> ['WND', 'CIG', 'VIS', 'TMP', 'DEW', 'SLP']) AS served
    FROM windows
    JOIN parse_service_replies USING (reply_id)
    JOIN (SELECT reply_id, records FROM judged_replies) USING (reply_id)
    WHERE observed_at BETWEEN started_at AND ended_at
    GROUP BY ALL
), kept AS (
    SELECT reply_id, observed_at, coalesce(report_type, '') AS kind,
           list([wnd, cig, vis, tmp, dew, slp]) AS kept
    FROM windows
    JOIN observations USING (station)
    WHERE observed_at BETWEEN started_at AND ended_at
    GROUP BY ALL
), fields AS (
    SELECT reply_id, n, [r[n] FOR r IN s.served IF r[n] <> ''] AS a, [r[n] FOR r IN k.kept IF r[n] <> ''] AS b,
           len(a) > 0 AND len(b) > 0 AND NOT list_has_any(a, b) AS differs
    FROM served s
    FULL JOIN kept k USING (reply_id, observed_at, kind), range(1, 7) t(n)
)
SELECT station, started_at, ended_at,
       count(*) FILTER (n = 1 AND a IS NOT NULL AND b IS NOT NULL) AS shared_count,
       count(*) FILTER (n = 1 AND b IS NULL) AS service_only_count,
       count(*) FILTER (n = 1 AND a IS NULL) AS stored_only_count,
       count(*) FILTER (n = 1 AND differs) AS wnd_conflicts,
       count(*) FILTER (n = 2 AND differs) AS cig_conflicts,
       count(*) FILTER (n = 3 AND differs) AS vis_conflicts,
       count(*) FILTER (n = 4 AND differs) AS tmp_conflicts,
       count(*) FILTER (n = 5 AND differs) AS dew_conflicts,
       count(*) FILTER (n = 6 AND differs) AS slp_conflicts
FROM windows
LEFT JOIN fields USING (reply_id)
GROUP BY ALL
