-- uses: linked_stations
SELECT meteostation_id,
       'https://archive.example/data/global-hourly/access/2018/' || meteostation_id || '.csv' AS url
FROM linked_stations
