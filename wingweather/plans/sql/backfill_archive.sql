-- uses: linked_stations, archive_outcomes
SELECT file_year, meteostation_id, coalesce(status, 'missing') AS status,
       coalesce(row_count, 0) AS row_count, first_at, last_at
FROM (SELECT unnest([2019, 2020, 2022, 2023]) AS file_year, meteostation_id FROM linked_stations)
LEFT JOIN archive_outcomes ON file_name = file_year || '-' || meteostation_id || '.csv'
