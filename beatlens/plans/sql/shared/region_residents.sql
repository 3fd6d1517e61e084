-- uses: strata, regions_and_city, build_borough_population
SELECT region_name, sex, age_range, ethnic_group, coalesce(sum(people), 0) AS people
FROM (SELECT * FROM regions_and_city, strata)
LEFT JOIN (
    SELECT *, regexp_extract(self_defined_ethnicity, '^\pL*') AS ethnic_group
    FROM build_borough_population JOIN borough_regions USING (borough_name)
) USING (region_name, sex, age_range, ethnic_group)
GROUP BY ALL
