-- uses: judged_replies
WITH numbered AS (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM judged_replies
    UNION ALL
    SELECT *, NULL, 0 FROM judged_replies WHERE len(records) = 0
)
SELECT reply_id, record_no::INT AS record_no, station,
       if(length(record ->> 'DATE') = 19, try_strptime(record ->> 'DATE', '%Y-%m-%dT%H:%M:%S'), NULL)
           AS observed_at,
       date_sub('second', started_at + INTERVAL 30 MINUTE, observed_at) AS offset_seconds,
       record ->> 'TMP' AS tmp,
       len(list_distinct(json_keys(record)))::INT AS member_count
FROM numbered
