-- uses: cohort, region_residents
WITH placed AS (
    SELECT * FROM cohort WHERE region_name IS NOT NULL
), counts AS (
    SELECT region_name, sex, age_range, ethnic_group, count(record_id) AS searches, people
    FROM region_residents
    LEFT JOIN {{with_citywide(placed)}} USING (region_name, sex, age_range, ethnic_group)
    GROUP BY ALL
)
SELECT *, 1000 * searches / nullif(people, 0) AS search_rate,
    1000 * sum(searches) OVER w / nullif(sum(people) OVER w, 0) AS overall_rate,
    search_rate / nullif(overall_rate, 0) AS relative_rate
FROM counts
WINDOW w AS (PARTITION BY region_name)
