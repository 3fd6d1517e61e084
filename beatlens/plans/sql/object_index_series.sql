-- uses: months, main_objects
WITH counts AS (
    SELECT object_group, month_start, count(record_id) AS searches,
        sum(count(record_id)) OVER (PARTITION BY object_group) AS overall
    FROM (SELECT * FROM main_objects, months)
    LEFT JOIN placed_searches USING (object_group, month_start)
    GROUP BY object_group, month_start
)
SELECT object_group, month_start, searches,
    searches / nullif(first(searches) OVER (PARTITION BY object_group ORDER BY month_start), 0)
        AS index_value,
    dense_rank() OVER (ORDER BY overall DESC, object_group)::INT AS display_order
FROM counts
WHERE month_start >= DATE '2018-08-01'
