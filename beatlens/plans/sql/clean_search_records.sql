SELECT
    CASE
        WHEN contains(source_path, 'btp') THEN 'Transport Police'
        WHEN contains(source_path, 'old-city') THEN 'Old City Police'
        WHEN contains(source_path, 'metropolitan') THEN 'Metro Police'
    END AS police_force,
    search_type, searched_at, latitude, longitude, lower(gender) AS gender, age_range,
    self_defined_ethnicity, officer_defined_ethnicity, legislation,
    lower(object_of_search) AS object_of_search, lower(outcome) AS outcome
FROM search_records
WHERE police_force IS NOT NULL
