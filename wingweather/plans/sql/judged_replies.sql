-- Every reply with its records, which are null unless the reply is successful.
WITH arrays AS (
    SELECT *,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
           END AS items
    FROM service_replies
)
SELECT reply_id, station, started_at, ended_at,
       if(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, items, NULL)
           AS records
FROM arrays
