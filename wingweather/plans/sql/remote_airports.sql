-- uses: link_rule_comparison
SELECT airport_id, plain_station AS meteostation_id, plain_km AS distance_km
FROM link_rule_comparison
WHERE plain_km > 50
