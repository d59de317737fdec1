-- Enriches everything twice, before and after the deliveries, and compares.
-- uses: link_nearest_station, delivered_records, upsert_archive_observations
WITH versions AS (
    SELECT *, row_number() OVER (
        ORDER BY lupdate DESC, delivered_at DESC, export_id DESC, record_no DESC, incident_date,
                 time_text, airport_id, indicated_damage, damage_level, cost_repairs, remarks
    ) AS age
    FROM (FROM strike_reports UNION ALL BY NAME FROM delivered_records)
), old_reports AS (
    SELECT DISTINCT ON (index_nr) * FROM versions WHERE export_id IS NULL ORDER BY index_nr, age
), new_reports AS (
    SELECT DISTINCT ON (index_nr) * FROM versions ORDER BY index_nr, age
), new_records AS (
    SELECT * EXCLUDE (merge_action) FROM upsert_archive_observations
), old_links AS (
    FROM link_nearest_station
), fresh_links AS (
{{link_nearest_station: strike_reports=new_reports}}
), new_links AS (
    FROM old_links UNION ALL FROM fresh_links ANTI JOIN old_links USING (airport_id)
), old_weather AS (
{{enrich_end_to_end: strike_reports=old_reports, link_nearest_station=old_links}}
), new_weather AS (
{{enrich_end_to_end: strike_reports=new_reports, link_nearest_station=new_links, observations=new_records}}
)
SELECT n.*,
       CASE
           WHEN o.index_nr IS NULL THEN 'inserted'
           WHEN o.meteostation_id <> n.meteostation_id OR o.raw_incidented_at <> n.raw_incidented_at THEN 'replanned'
           WHEN o.json_data <> n.json_data THEN 'revised'
           ELSE 'kept'
       END AS change_kind
FROM new_weather n
LEFT JOIN old_weather o ON o.index_nr = n.index_nr
