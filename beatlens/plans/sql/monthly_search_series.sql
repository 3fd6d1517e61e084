-- uses: months, regions_and_city
WITH counts AS (
    SELECT region_name, month_start, count(record_id) AS searches
    FROM (SELECT * FROM regions_and_city, months WHERE in_history)
    LEFT JOIN {{with_citywide(placed_searches)}} USING (region_name, month_start)
    GROUP BY ALL
), rolled AS (
    SELECT *, searches - lag(searches) OVER w AS difference,
        difference / nullif(lag(searches) OVER w, 0) AS relative_change,
        if(row_number() OVER w >= 12, sum(searches) OVER (w ROWS 11 PRECEDING), NULL)::BIGINT
            AS rolling_year
    FROM counts
    WINDOW w AS (PARTITION BY region_name ORDER BY month_start)
)
SELECT *, rolling_year - lag(rolling_year, 12) OVER (PARTITION BY region_name ORDER BY month_start)
    AS rolling_difference
FROM rolled
