-- uses: cohort, city_residents, categories
WITH counts AS (
    SELECT category, sex, age_range, ethnic_group, count(record_id) AS searches, people
    FROM (SELECT * FROM categories, city_residents)
    LEFT JOIN cohort USING (category, sex, age_range, ethnic_group)
    GROUP BY ALL
)
SELECT *, 1000 * searches / nullif(people, 0) AS search_rate,
    1000 * sum(searches) OVER w / nullif(sum(people) OVER w, 0) AS category_rate,
    search_rate / nullif(category_rate, 0) AS relative_rate
FROM counts
WINDOW w AS (PARTITION BY category)
