-- uses: strata, build_city_population
SELECT sex, age_range, ethnic_group, coalesce(sum(people), 0) AS people
FROM strata
LEFT JOIN (
    SELECT *, regexp_extract(self_defined_ethnicity, '^\pL*') AS ethnic_group
    FROM build_city_population
) USING (sex, age_range, ethnic_group)
GROUP BY ALL
