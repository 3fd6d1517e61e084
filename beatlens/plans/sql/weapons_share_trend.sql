-- uses: months
WITH points AS (
    SELECT 'Citywide' AS area, 12 - ago AS x, avg((object_group = 'weapons')::INT) AS y
    FROM months LEFT JOIN placed_searches USING (month_start)
    WHERE ago < 12
    GROUP BY ago
)
SELECT n::INT AS months_used, slope, 12 * slope AS annual_slope, p_value,
    CASE
        WHEN p_value < 0.05 AND annual_slope > 0.05 THEN 'increased'
        WHEN p_value < 0.05 AND annual_slope < -0.05 THEN 'decreased'
        ELSE 'unchanged'
    END AS verdict
FROM {{line_fit(points)}}
