-- The least row of each station and time.
SELECT *
FROM observations
WHERE station IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station, observed_at
    ORDER BY source_code, latitude, longitude, elevation, station_name, report_type, call_sign,
             quality_control, wnd, cig, vis, tmp, dew, slp
) = 1
