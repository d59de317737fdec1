-- The least row of each station and time as JSON. Merging into {} drops the null members.
-- uses: least_observations
SELECT station, observed_at, report_type, tmp,
       json_merge_patch(
           '{}', to_json(struct_update(o, observed_at := strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%f')))
       )::VARCHAR AS json_data
FROM least_observations o
