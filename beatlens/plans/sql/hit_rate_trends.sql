-- uses: months, categories
WITH points AS (
    SELECT category, 12 - ago AS x, avg(hit::INT) AS y
    FROM (SELECT * FROM categories, months WHERE ago < 12)
    LEFT JOIN placed_searches USING (category, month_start)
    GROUP BY ALL
)
SELECT category, n::INT AS months_used, slope, std_error, p_value, direction
FROM {{line_fit(points)}}
