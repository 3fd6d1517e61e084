-- uses: city_area_searches, months
WITH reported AS (
    SELECT *, date_trunc('quarter', month_start)::DATE AS report FROM city_area_searches
), quarters AS (
    SELECT *, coalesce(counted, 0) AS searches
    FROM (SELECT DISTINCT date_trunc('quarter', month_start)::DATE AS report FROM months
        WHERE in_history)
    LEFT JOIN {{headline_figures(reported)}} USING (report)
)
SELECT report AS quarter_start, searches,
    searches / date_diff('day', report, report + INTERVAL 3 MONTH) AS per_day,
    searches / 13 AS per_week,
    (searches - lag(searches) OVER w) / nullif(lag(searches) OVER w, 0) AS quarter_change,
    top_object, top_object_share, hit_rate, concentration
FROM quarters
WINDOW w AS (ORDER BY report)
