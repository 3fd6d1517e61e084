-- uses: city_area_searches, months
WITH editions AS (
    SELECT month_start AS report
    FROM months JOIN calendar ON month_start - INTERVAL 11 MONTH >= first_month
    WHERE month(month_start) IN (3, 6, 9, 12)
), reported AS (
    SELECT * FROM editions
    JOIN city_area_searches ON month_start BETWEEN report - INTERVAL 11 MONTH AND report
), figures AS (
    SELECT *, coalesce(counted, 0) AS searches
    FROM editions LEFT JOIN {{headline_figures(reported)}} USING (report)
)
SELECT year(own.report) || '_q' || quarter(own.report) AS edition, own.searches,
    (own.searches - earlier.searches) / nullif(earlier.searches, 0) AS annual_change,
    own.top_object, own.top_object_share, own.no_action_share, own.concentration
FROM figures AS own LEFT JOIN figures AS earlier ON earlier.report = own.report - INTERVAL 1 YEAR
