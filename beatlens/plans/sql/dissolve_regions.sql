-- uses: area_shape_metrics, city_boroughs
WITH members AS (
    SELECT region_name, borough_code AS area_code FROM {{with_citywide(city_boroughs)}}
), outer_edges AS (
    SELECT region_name, max(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS metres
    FROM members JOIN metre_edges USING (area_code)
    GROUP BY region_name, list_sort([[x1, y1], [x2, y2]])
    HAVING count(*) = 1
)
SELECT region_name, count(*)::INT AS boroughs, sum(area_m2) AS area_m2, outline_m,
    min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM members
JOIN area_shape_metrics USING (area_code)
JOIN (SELECT region_name, sum(metres) AS outline_m FROM outer_edges GROUP BY ALL)
    USING (region_name)
GROUP BY region_name, outline_m
