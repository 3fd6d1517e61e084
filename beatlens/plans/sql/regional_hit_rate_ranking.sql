-- uses: year_searches, regions, categories
WITH monthly AS (
    SELECT region_name, category, month_start, avg(hit::INT) AS rate FROM year_searches GROUP BY ALL
), medians AS (
    SELECT region_name, category, count(rate)::INT AS months_used, median(rate) AS typical
    FROM (SELECT * FROM regions, categories) LEFT JOIN monthly USING (region_name, category)
    GROUP BY ALL
), gaps AS (
    SELECT *, round(abs(typical - city_hit_rate), 12) AS gap,
        if(typical > city_hit_rate, 'higher', 'lower') AS side
    FROM medians
    LEFT JOIN (SELECT category, avg(hit::INT) AS city_hit_rate FROM year_searches GROUP BY ALL)
        USING (category)
)
SELECT region_name, category, months_used, typical AS median_monthly_rate,
    if(months_used > 0,
        rank() OVER (PARTITION BY region_name ORDER BY round(typical, 12) DESC), NULL
    )::INT AS rate_rank,
    city_hit_rate,
    CASE
        WHEN gap > 0.05 THEN side
        WHEN gap > 0.025 THEN 'slightly ' || side
        WHEN gap > 0.01 THEN 'marginally ' || side
        WHEN gap >= 0 THEN 'about the same'
    END AS comparison
FROM gaps
