-- uses: months, categories, regions_and_city
WITH monthly AS (
    SELECT region_name, category, month_start, count(hit) AS known, count(*) FILTER (hit) AS hits,
        avg(hit::INT) AS hit_rate
    FROM (SELECT * FROM regions_and_city, categories, months WHERE month_start >= DATE '2018-04-01')
    LEFT JOIN {{with_citywide(placed_searches)}} USING (region_name, category, month_start)
    GROUP BY ALL
)
SELECT *, if(count(hit_rate) OVER w = 6, avg(hit_rate) OVER w, NULL) AS moving_average
FROM monthly
WINDOW w AS (PARTITION BY region_name, category ORDER BY month_start ROWS 5 PRECEDING)
