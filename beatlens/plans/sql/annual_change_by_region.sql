-- uses: months, regions_and_city
WITH years AS (
    SELECT region_name, count(*) FILTER (ago // 12 = 0) AS searches,
        count(*) FILTER (ago // 12 = 1) AS previous_searches,
        count(*) FILTER (ago // 12 = 2) AS earlier_searches
    FROM regions_and_city
    LEFT JOIN {{with_citywide(placed_searches)}} USING (region_name)
    LEFT JOIN months USING (month_start)
    GROUP BY ALL
)
SELECT *, (searches - previous_searches) / nullif(previous_searches, 0) AS annual_change,
    (previous_searches - earlier_searches) / nullif(earlier_searches, 0) AS previous_change,
    CASE
        WHEN previous_searches = 0 THEN NULL
        WHEN 100 * searches <= 95 * previous_searches THEN 'falling'
        WHEN 100 * searches <= 99 * previous_searches THEN 'slightly falling'
        WHEN 100 * searches <= 101 * previous_searches THEN 'constant'
        WHEN 100 * searches <= 105 * previous_searches THEN 'slightly rising'
        ELSE 'rising'
    END AS change_class
FROM years
