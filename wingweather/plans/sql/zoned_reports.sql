-- The valid reports with their time in UTC. A local time is read with the offset of the day
-- before if that offset fits it or none does, and else with the offset of the day after.
-- uses: valid_reports
WITH zoned AS (
    SELECT index_nr, airport_id, raw_incidented_at AS local_at, coalesce(z.zone_id, 'UTC') AS zone_id
    FROM valid_reports r
    LEFT JOIN (FROM state_zones WHERE zone_id IN (SELECT name FROM pg_timezone_names())) z
        ON z.state_code = r.state_code
), readings AS (
    SELECT *,
           timezone('UTC', timezone(zone_id, local_at - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_earlier,
           timezone('UTC', timezone(zone_id, local_at + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_later
    FROM zoned
)
SELECT index_nr, airport_id, local_at, zone_id,
       if(timezone(zone_id, timezone('UTC', by_earlier)) <> local_at
          AND timezone(zone_id, timezone('UTC', by_later)) = local_at, by_later, by_earlier) AS utc_at
FROM readings
