-- uses: disparity_by_category, regional_disparity_by_category
WITH leaders AS (
    SELECT region_name, sex, age_range, ethnic_group FROM regional_disparity_by_category
    WHERE top_group
    UNION ALL
    SELECT 'Citywide', sex, age_range, ethnic_group FROM disparity_by_category
    WHERE search_rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY category ORDER BY search_rate DESC, sex, age_range, ethnic_group) = 1
), agreements AS (
    SELECT region_name, sex, age_range, ethnic_group, count(*)::INT AS categories
    FROM leaders
    GROUP BY region_name, sex,
        GROUPING SETS ((age_range, ethnic_group), (ethnic_group), (age_range))
    HAVING count(*) >= 3
)
SELECT region_name,
    CASE WHEN categories = 5 THEN 'all' WHEN categories >= 3 THEN 'most' ELSE 'none' END
        AS agreement,
    sex, age_range, ethnic_group, categories
FROM regions_and_city LEFT JOIN agreements USING (region_name)
QUALIFY row_number() OVER (
    PARTITION BY region_name ORDER BY categories < 5, ethnic_group IS NULL, age_range IS NULL) = 1
