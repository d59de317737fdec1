-- uses: compact_observations, load_archive_files
WITH stored AS (
    SELECT * EXCLUDE (copy_count) FROM compact_observations
), incoming AS (
    SELECT * EXCLUDE (file_name)
    FROM load_archive_files
    WHERE station IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, observed_at, report_type
        ORDER BY source_code, latitude, longitude, elevation, station_name, call_sign, quality_control,
                 wnd, cig, vis, tmp, dew, slp
    ) = 1
)
SELECT unnest(if(i.station IS NULL, s, i)),
       CASE
           WHEN s.station IS NULL THEN 'inserted'
           WHEN i.station IS NOT NULL AND s IS DISTINCT FROM i THEN 'updated'
           ELSE 'kept'
       END AS merge_action
FROM stored s
FULL JOIN incoming i
    ON i.station = s.station AND i.observed_at = s.observed_at
    AND i.report_type IS NOT DISTINCT FROM s.report_type
