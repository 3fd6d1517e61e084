-- uses: months, main_objects, regions_and_city
WITH points AS (
    SELECT region_name, object_group, 12 - ago AS x, count(record_id) AS y
    FROM (SELECT * FROM regions_and_city, main_objects, months WHERE ago < 12)
    LEFT JOIN {{with_citywide(placed_searches)}} USING (region_name, object_group, month_start)
    GROUP BY ALL
)
SELECT region_name, object_group, slope, intercept, std_error, p_value, direction
FROM {{line_fit(points)}}
