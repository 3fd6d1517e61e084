-- uses: months
WITH monthly AS (
    SELECT month_start, ago, count(*) FILTER (hit) / nullif(count(record_id), 0) AS rate
    FROM months LEFT JOIN placed_searches USING (month_start)
    GROUP BY ALL
), points AS (
    SELECT 'Citywide' AS area, 25 - ago AS x, rate AS y FROM monthly WHERE ago < 25
)
SELECT (SELECT avg(rate) FROM monthly WHERE year(month_start) = 2018) AS baseline_rate,
    (SELECT avg(rate) FROM monthly WHERE ago < 6) AS recent_rate,
    slope, p_value, direction, direction <> 'flat' AS reportable
FROM {{line_fit(points)}}
