-- uses: accepted_headers, archive_cells
WITH names AS (
    SELECT name, count(*) AS file_count
    FROM (SELECT unnest(list_distinct(header)) AS name FROM accepted_headers)
    GROUP BY ALL
)
SELECT name AS column_name, file_count, count(text) AS filled_count,
       CASE
           WHEN name = 'STATION' OR count(text) = 0 THEN 'string'
           WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]{1,18}')) THEN 'bigint'
           WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
           WHEN count(try_strptime(text, '%Y-%m-%dT%H:%M:%S')) FILTER (length(text) = 19) = count(text)
               THEN 'timestamp_ntz'
           ELSE 'string'
       END AS inferred_type
FROM names
LEFT JOIN archive_cells USING (name)
GROUP BY name, file_count
