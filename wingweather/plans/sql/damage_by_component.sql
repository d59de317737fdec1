WITH flags AS (
    SELECT if(animal_size IN ('Small', 'Medium', 'Large'), animal_size, 'Unknown') AS size_class,
           unnest(['rad', 'windshld', 'nose', 'eng1', 'eng2', 'eng3', 'eng4', 'prop', 'wing_rot',
                   'fuse', 'lg', 'tail', 'lghts', 'other']) AS component,
           unnest(list_value(*COLUMNS('^str_'))) = 1 AS struck,
           unnest(list_value(*COLUMNS('^dam_'))) = 1 AS damaged
    FROM strike_reports
)
SELECT component, size_class, count(*) FILTER (struck) AS struck_count,
       count(*) FILTER (damaged) AS damaged_count, count(*) FILTER (struck AND damaged) AS both_count,
       both_count / nullif(struck_count, 0) AS damage_rate
FROM flags
GROUP BY component, size_class
