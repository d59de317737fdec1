-- uses: zoned_reports
SELECT index_nr, local_at, zone_id, utc_at, date_diff('minute', utc_at, local_at)::INT AS offset_minutes
FROM zoned_reports
