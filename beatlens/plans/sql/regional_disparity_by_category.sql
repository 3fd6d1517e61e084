-- uses: cohort, region_residents, categories
WITH counts AS (
    SELECT region_name, category, sex, age_range, ethnic_group, count(record_id) AS searches,
        people, 1000 * count(record_id) / nullif(people, 0) AS search_rate
    FROM (SELECT * FROM categories, region_residents WHERE region_name <> 'Citywide')
    LEFT JOIN cohort USING (region_name, category, sex, age_range, ethnic_group)
    GROUP BY region_name, category, sex, age_range, ethnic_group, people
)
SELECT *,
    search_rate / nullif(1000 * sum(searches) OVER w / nullif(sum(people) OVER w, 0), 0)
        AS relative_rate,
    coalesce(search_rate > 0, false) AND row_number() OVER (
        w ORDER BY search_rate DESC NULLS LAST, sex, age_range, ethnic_group) = 1 AS top_group
FROM counts
WINDOW w AS (PARTITION BY region_name, category)
