-- uses: year_searches, strata
SELECT record_id, region_name, category, sex, age_range, ethnic_group
FROM (SELECT *, gender AS sex FROM year_searches) JOIN strata USING (sex, age_range, ethnic_group)
WHERE search_type <> 'Vehicle search'
