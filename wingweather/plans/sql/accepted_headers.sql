-- The header of every archive file that has all 16 core columns.
-- uses: archive_lines
SELECT file_name, fields AS header
FROM archive_lines
WHERE line_no = 1 AND list_has_all(fields, [
    'STATION', 'DATE', 'SOURCE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', 'REPORT_TYPE',
    'CALL_SIGN', 'QUALITY_CONTROL', 'WND', 'CIG', 'VIS', 'TMP', 'DEW', 'SLP'
])
