SELECT *, count(*) OVER (PARTITION BY station, observed_at, report_type) AS copy_count
FROM observations
WHERE station IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, observed_at, report_type
    ORDER BY source_code, latitude, longitude, elevation, station_name, call_sign, quality_control,
             wnd, cig, vis, tmp, dew, slp
) = 1
