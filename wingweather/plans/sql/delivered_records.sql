-- The main columns of every delivered record that has 100 fields and a report number.
WITH files AS (
    SELECT export_id, delivered_at, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:] AS records
    FROM strike_exports
), split AS (
    SELECT export_id, delivered_at, generate_subscripts(records, 1)::INT AS record_no,
           regexp_extract_all(unnest(records) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS pieces
    FROM files
), cleaned AS (
    SELECT *,
           list_transform(
               list_transform(pieces, lambda p: if(p LIKE '"%"', replace(p[2:-2], '""', '"'), p)),
               lambda v: if(v IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, v)
           ) AS f
    FROM split
    WHERE len(pieces) = 100
)
SELECT try_cast(f[1] AS BIGINT) AS index_nr, try_cast(f[2] AS TIMESTAMP) AS incident_date,
       f[5] AS time_text, f[7] AS airport_id, try_cast(f[44] AS BIGINT) AS indicated_damage,
       f[45] AS damage_level, try_cast(f[39] AS DOUBLE) AS cost_repairs, f[84] AS remarks,
       try_cast(f[9] AS DOUBLE) AS latitude, try_cast(f[10] AS DOUBLE) AS longitude,
       f[99] AS lupdate, export_id, delivered_at, record_no
FROM cleaned
WHERE index_nr IS NOT NULL
