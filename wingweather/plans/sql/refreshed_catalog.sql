-- The columns of the newer catalogue that links depend on, with moved stations at their last position.
-- uses: station_position_history
WITH named_files AS (
    SELECT file_id AS file_name, body FROM catalog_files
), catalog_lines AS (
{{archive_lines: archive_files=named_files}}
), listed AS (
    SELECT [if(v IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, v)
            FOR v IN [d.fields[list_position(h.fields, name)] FOR name IN ['USAF', 'WBAN', 'LAT', 'LON', 'END']]] AS f
    FROM catalog_lines h
    JOIN catalog_lines d USING (file_name)
    WHERE h.line_no = 1 AND d.line_no > 1 AND list_has_all(h.fields, ['USAF', 'WBAN', 'LAT', 'LON', 'END'])
), moves AS (
    SELECT station, arg_max([latitude, longitude], valid_from) AS ended
    FROM station_position_history
    GROUP BY station
    HAVING ended <> arg_min([latitude, longitude], valid_from)
)
SELECT f[1] AS usaf, f[2] AS wban, coalesce(ended[1], try_cast(f[3] AS DOUBLE)) AS lat,
       coalesce(ended[2], try_cast(f[4] AS DOUBLE)) AS lon, f[5] AS end_date
FROM listed
LEFT JOIN moves ON station = f[1] || f[2]
WHERE isfinite(try_cast(f[3] AS DOUBLE)) AND isfinite(try_cast(f[4] AS DOUBLE))
UNION ALL BY NAME
(FROM station_catalog LIMIT 0)
