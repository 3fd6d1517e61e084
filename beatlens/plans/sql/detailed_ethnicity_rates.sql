-- uses: year_searches, build_city_population
WITH cells AS (
    SELECT sex, age_range, self_defined_ethnicity, people, count(record_id) AS searches
    FROM build_city_population
    LEFT JOIN (SELECT *, gender AS sex FROM year_searches WHERE search_type <> 'Vehicle search')
        USING (sex, age_range, self_defined_ethnicity)
    WHERE sex IN ('female', 'male') AND age_range <> 'under 10'
    GROUP BY ALL
), totals AS (
    SELECT regexp_extract(self_defined_ethnicity, '^\pL*') AS ethnic_group,
        nullif(regexp_extract(self_defined_ethnicity, ' - (.*)', 1), '') AS ethnicity,
        sum(searches)::BIGINT AS searches, sum(people) AS people
    FROM cells
    GROUP BY self_defined_ethnicity
)
SELECT *, 1000 * searches / nullif(people, 0) AS search_rate,
    1000 * sum(searches) OVER w / nullif(sum(people) OVER w, 0) AS group_rate,
    search_rate / nullif(group_rate, 0) AS relative_rate
FROM totals
WINDOW w AS (PARTITION BY ethnic_group)
