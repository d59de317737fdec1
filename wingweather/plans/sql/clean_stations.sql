SELECT usaf || wban AS meteostation_id, usaf, wban, station_name, ctry, state_code, icao,
       lat, lon, elev_m,
       if(regexp_full_match(begin_date, '[0-9]{8}'), try_strptime(begin_date, '%Y%m%d'), NULL) AS begin_at,
       if(regexp_full_match(end_date, '[0-9]{8}'), try_strptime(end_date, '%Y%m%d'), NULL) AS end_at
FROM station_catalog
WHERE NOT isnan(lat) AND NOT isnan(lon) AND end_at >= TIMESTAMP '2018-01-01'
