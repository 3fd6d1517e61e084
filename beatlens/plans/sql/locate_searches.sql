-- uses: placed_searches
SELECT police_force, searched_at, latitude, longitude, object_group, outcome, borough_code,
    region_name, ward_code, neighbourhood_code
FROM placed_searches
