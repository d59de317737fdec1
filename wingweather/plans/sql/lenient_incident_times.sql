SELECT index_nr, time_text,
       string_split(time_text, ':')[1] AS hour_text,
       string_split(time_text, ':')[2] AS minute_text,
       CASE
           WHEN regexp_full_match(time_text, ' *[0-9]{1,2}:[0-9]{2} *')
                AND try_cast(hour_text AS INT) <= 23 AND try_cast(minute_text AS INT) <= 59
           THEN incident_date::DATE + to_hours(hour_text::INT) + to_minutes(minute_text::INT)
       END AS struck_at
FROM strike_reports
