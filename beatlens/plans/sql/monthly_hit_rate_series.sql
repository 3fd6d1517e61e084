-- uses: months, regions_and_city
SELECT region_name, month_start, count(record_id) AS searches, count(*) FILTER (hit) AS hits,
    hits / nullif(searches, 0) AS hit_rate
FROM (SELECT * FROM regions_and_city, months WHERE in_history)
LEFT JOIN {{with_citywide(placed_searches)}} USING (region_name, month_start)
GROUP BY region_name, month_start
