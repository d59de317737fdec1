-- Every observation with a station and a time, whole, with its seven measures.
WITH pieces AS (
    SELECT o AS observation, string_split(wnd, ',') AS w, string_split(cig, ',') AS c,
           string_split(vis, ',') AS v, string_split(tmp, ',') AS t, string_split(dew, ',') AS d,
           string_split(slp, ',') AS p
    FROM observations o
    WHERE station IS NOT NULL AND observed_at IS NOT NULL
), numbers AS (
    SELECT observation,
           list_transform(
               [[w[1], w[2], '[0-9]{3}'], [w[4], w[5], '[0-9]{4}'], [c[1], c[2], '[0-9]{5}'],
                [v[1], v[2], '[0-9]{6}'], [t[1], t[2], '[+-][0-9]{4}'], [d[1], d[2], '[+-][0-9]{4}'],
                [p[1], p[2], '[0-9]{5}']],
               lambda x: CASE
                   WHEN regexp_full_match(x[1], x[3]) AND NOT regexp_full_match(x[1], '[+-]?9+')
                        AND coalesce(x[2], '') NOT IN ('2', '3', '6', '7')
                   THEN x[1]::INT
               END
           ) AS n
    FROM pieces
)
SELECT observation, n[1] AS wind_dir, n[2] / 10 AS wind_ms, n[3] AS ceiling_m, n[4] AS visibility_m,
       n[5] / 10 AS temp_c, n[6] / 10 AS dew_c, n[7] / 10 AS pressure_hpa
FROM numbers
