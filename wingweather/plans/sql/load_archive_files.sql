-- uses: archive_cells
WITH records AS (
    SELECT file_name, map_from_entries(list((name, text))) AS r
    FROM archive_cells
    GROUP BY file_name, line_no
)
SELECT file_name, r['STATION'] AS station,
       if(length(r['DATE']) = 19, try_strptime(r['DATE'], '%Y-%m-%dT%H:%M:%S'), NULL) AS observed_at,
       r['SOURCE'] AS source_code,
       try_cast(r['LATITUDE'] AS DOUBLE) AS latitude,
       try_cast(r['LONGITUDE'] AS DOUBLE) AS longitude,
       try_cast(r['ELEVATION'] AS DOUBLE) AS elevation,
       r['NAME'] AS station_name, r['REPORT_TYPE'] AS report_type, r['CALL_SIGN'] AS call_sign,
       r['QUALITY_CONTROL'] AS quality_control, r['WND'] AS wnd, r['CIG'] AS cig, r['VIS'] AS vis,
       r['TMP'] AS tmp, r['DEW'] AS dew, r['SLP'] AS slp
FROM records
