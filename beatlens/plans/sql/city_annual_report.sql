-- uses: city_area_searches, annual_change_by_region
WITH reported AS (
    SELECT *, year(last_month) || '_q' || quarter(last_month) AS report
    FROM city_area_searches JOIN calendar ON month_start >= year_start
)
SELECT report AS edition, searches, searches / 52 AS per_week, annual_change, change_class,
    (
        SELECT if(sum(5.5 - ago) > 0, 'increased', 'decreased')
        FROM reported JOIN months USING (month_start)
    ) AS direction,
    top_object, top_object_share, no_action_share, concentration
FROM {{headline_figures(reported)}} JOIN annual_change_by_region ON region_name = 'Citywide'
