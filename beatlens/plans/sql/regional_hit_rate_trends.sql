-- uses: months, categories, regions
WITH points AS (
    SELECT region_name, category, 12 - ago AS x, avg(hit::INT) AS y
    FROM (SELECT * FROM regions, categories, months WHERE ago < 12)
    LEFT JOIN placed_searches USING (region_name, category, month_start)
    GROUP BY ALL
)
SELECT region_name, category, n::INT AS months_used, slope, std_error, p_value, direction
FROM {{line_fit(points)}}
