-- uses: months, main_objects, regions
WITH counts AS (
    SELECT region_name, object_group, month_start, count(record_id) AS searches,
        sum(count(record_id)) OVER (PARTITION BY region_name, object_group) AS overall
    FROM (SELECT * FROM regions, main_objects, months)
    LEFT JOIN placed_searches USING (region_name, object_group, month_start)
    GROUP BY region_name, object_group, month_start
)
SELECT * EXCLUDE (overall), searches / nullif(first(searches) OVER w, 0) AS index_value,
    dense_rank() OVER (PARTITION BY region_name ORDER BY overall DESC, object_group)::INT
        AS display_order
FROM counts
WHERE month_start >= DATE '2018-06-01'
WINDOW w AS (PARTITION BY region_name, object_group ORDER BY month_start)
