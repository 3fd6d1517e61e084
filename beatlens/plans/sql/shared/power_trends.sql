-- uses: months, categories, regions_and_city
WITH series AS (
    SELECT region_name, category, 12 - ago AS x,
        count(*) FILTER (object_of_search <> 'crossbows') AS y
    FROM (SELECT * FROM regions_and_city, categories, months WHERE month_start >= DATE '2018-06-01')
    LEFT JOIN {{with_citywide(placed_searches)}} USING (region_name, category, month_start)
    WHERE starts_with(category, 'weapons')
    GROUP BY ALL
), points AS (
    SELECT * FROM series WHERE x >= 1
), growth AS (
    SELECT region_name, category, median((y - earlier) / nullif(earlier, 0)) AS median_growth
    FROM points
    LEFT JOIN (SELECT region_name, category, x + 1 AS x, y AS earlier FROM series)
        USING (region_name, category, x)
    GROUP BY ALL
)
SELECT region_name, category, sy::BIGINT AS searches,
    sy / nullif(sum(sy) OVER (PARTITION BY region_name), 0) AS share, slope, p_value, direction,
    median_growth
FROM {{line_fit(points)}} JOIN growth USING (region_name, category)
