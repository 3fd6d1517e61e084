SELECT if(borough_name = 'Greater City', 'Citywide', borough_name) AS borough_name,
    lower(sex) AS sex,
    CASE
        WHEN NOT regexp_full_match(age, '[0-9]+') THEN NULL
        WHEN try_cast(age AS DOUBLE) < 10 THEN 'under 10'
        WHEN try_cast(age AS DOUBLE) < 18 THEN '10-17'
        WHEN try_cast(age AS DOUBLE) < 25 THEN '18-24'
        WHEN try_cast(age AS DOUBLE) < 35 THEN '25-34'
        ELSE 'over 34'
    END AS age_range,
    coalesce(clean_label, ethnic_group) AS self_defined_ethnicity,
    sum(coalesce(y2022, 0)) AS people
FROM population_projections
LEFT JOIN label_map ON field_name = 'ethnic_group' AND raw_label = ethnic_group
WHERE borough_name NOT IN ('Inner City', 'Outer City') AND age <> 'All ages'
    AND ethnic_group NOT IN ('All persons', 'BAME')
GROUP BY 1, 2, 3, 4
