-- uses: cohort, city_residents
WITH counts AS (
    SELECT sex, age_range, ethnic_group, count(record_id) AS searches, people
    FROM city_residents LEFT JOIN cohort USING (sex, age_range, ethnic_group)
    GROUP BY ALL
)
SELECT *, 1000 * searches / nullif(people, 0) AS search_rate,
    1000 * sum(searches) OVER () / nullif(sum(people) OVER (), 0) AS overall_rate,
    search_rate / nullif(overall_rate, 0) AS relative_rate,
    coalesce(search_rate > overall_rate, false) AS above_overall
FROM counts
