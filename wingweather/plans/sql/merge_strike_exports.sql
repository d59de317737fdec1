-- uses: delivered_records
SELECT DISTINCT ON (index_nr)
       index_nr, incident_date, time_text, airport_id, indicated_damage, damage_level, cost_repairs,
       remarks, lupdate, export_id,
       CASE
           WHEN index_nr NOT IN (SELECT index_nr FROM strike_reports) THEN 'inserted'
           WHEN export_id IS NOT NULL THEN 'updated'
           ELSE 'kept'
       END AS merge_action
FROM (FROM strike_reports UNION ALL BY NAME FROM delivered_records)
ORDER BY index_nr, lupdate DESC, delivered_at DESC, export_id DESC, record_no DESC,
         incident_date, time_text, airport_id, indicated_damage, damage_level, cost_repairs, remarks
