-- uses: year_searches, city_annual_report, monthly_search_series
WITH listed AS (
    SELECT region_name, neighbourhood_code, neighbourhood_code AS area,
        count(*) OVER (PARTITION BY region_name) AS areas
    FROM neighbourhood_borough_pairs JOIN city_boroughs USING (borough_code)
    GROUP BY region_name, neighbourhood_code
), reported AS (
    SELECT *, region_name AS report
    FROM year_searches LEFT JOIN listed USING (region_name, neighbourhood_code)
), slopes AS (
    SELECT region_name, sum(ago) * sum(searches) > count(*) * sum(ago * searches) AS is_rising
    FROM monthly_search_series JOIN months USING (month_start)
    GROUP BY ALL
)
SELECT region_name,
    replace(lower(region_name), ' ', '-') || '-' || replace(edition, '_', '-') AS report_name,
    changes.searches, changes.annual_change, city.annual_change AS city_annual_change,
    if(is_rising, 'increased', 'decreased') AS direction, own.top_object, own.top_object_share,
    own.no_action_share, city.no_action_share AS city_no_action_share, own.concentration
FROM city_annual_report AS city, regions
JOIN annual_change_by_region AS changes USING (region_name)
JOIN slopes USING (region_name)
LEFT JOIN {{headline_figures(reported)}} AS own ON report = region_name
