-- uses: requested_reports, earliest_observations, measured_observations
WITH counts AS (
    SELECT if(sky IN ('No Cloud', 'Some Cloud', 'Overcast'), sky, 'Unknown') AS reported_sky,
           CASE WHEN chosen IS NULL THEN 'no_observation' WHEN ceiling_m IS NULL THEN 'not_measured'
                WHEN ceiling_m < 1000 THEN 'low' WHEN ceiling_m < 22000 THEN 'high'
                ELSE 'unlimited' END AS observed_ceiling,
           count(*) AS request_count
    FROM requested_reports
    LEFT JOIN earliest_observations USING (meteostation_id, raw_incidented_at)
    LEFT JOIN (SELECT DISTINCT * FROM measured_observations) ON observation IS NOT DISTINCT FROM chosen
    GROUP BY ALL
)
SELECT *, request_count / sum(request_count) OVER (PARTITION BY reported_sky) AS sky_share
FROM counts
