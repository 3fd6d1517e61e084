-- uses: city_area_searches, monthly_search_series
WITH reported AS (
    SELECT *, month_start AS report FROM city_area_searches
), city AS (
    SELECT * FROM monthly_search_series JOIN months USING (month_start)
    WHERE region_name = 'Citywide'
)
SELECT month_start, searches, relative_change AS month_change,
    (SELECT avg(relative_change) FROM city WHERE ago < 24) AS mean_growth,
    top_object, top_object_share, hit_rate,
    (
        SELECT borough_code FROM placed_searches JOIN calendar ON month_start = last_month
        WHERE borough_code IS NOT NULL
        GROUP BY borough_code ORDER BY count(*) DESC, borough_code LIMIT 1
    ) AS top_borough_code,
    concentration
FROM city LEFT JOIN {{headline_figures(reported)}} ON report = month_start
WHERE ago = 0
