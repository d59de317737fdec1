WITH species AS (
    SELECT airport_id, species_id, count(DISTINCT index_nr) AS report_count
    FROM strike_reports
    WHERE airport_id IS NOT NULL AND species_id IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT airport_id, species_id, month(incident_date)::INT AS peak_month, count(DISTINCT index_nr) AS n
    FROM strike_reports
    WHERE incident_date IS NOT NULL
    GROUP BY ALL
), peaks AS (
    SELECT DISTINCT ON (airport_id, species_id) * FROM months ORDER BY airport_id, species_id, n DESC, peak_month
)
SELECT airport_id,
       (row_number() OVER (PARTITION BY airport_id ORDER BY report_count DESC, species_id))::INT AS rn,
       species_id, report_count, peak_month
FROM species
LEFT JOIN peaks USING (airport_id, species_id)
QUALIFY rn <= 3
