-- uses: placed_searches
SELECT police_force, search_type, searched_at, latitude, longitude, gender, age_range,
    self_defined_ethnicity, officer_defined_ethnicity, legislation, object_of_search, outcome,
    object_group, category, hit, ethnic_group, month_start
FROM placed_searches
