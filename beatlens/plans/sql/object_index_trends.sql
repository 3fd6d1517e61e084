-- uses: months, object_trends
WITH counts AS (
    SELECT region_name, object_group, month_start, count(*) AS searches
    FROM {{with_citywide(placed_searches)}} JOIN months USING (month_start)
    WHERE ago < 12
    GROUP BY ALL
), bases AS (
    SELECT region_name, object_group, min(month_start) AS base_month,
        arg_min(searches, month_start) AS base_searches
    FROM counts
    GROUP BY ALL
)
SELECT region_name, object_group, base_month, base_searches, slope / base_searches AS index_slope,
    p_value, direction,
    if(base_searches > 0, row_number() OVER (
        PARTITION BY region_name ORDER BY round(abs(index_slope), 12) DESC, object_group
    ), NULL)::INT AS steepness_position
FROM object_trends LEFT JOIN bases USING (region_name, object_group)
