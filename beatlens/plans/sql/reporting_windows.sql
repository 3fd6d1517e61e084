-- uses: calendar
WITH spans (window_name, opening, months, fixed_days, weeks) AS (
    SELECT 'last month', last_month, 1, NULL, NULL FROM calendar
    UNION ALL SELECT 'last quarter', date_trunc('quarter', last_month), 3, NULL, 13 FROM calendar
    UNION ALL SELECT 'report year', year_start, 12, 365, 52 FROM calendar
    UNION ALL SELECT 'previous year', year_start - INTERVAL 1 YEAR, 12, 365, 52 FROM calendar
    UNION ALL
    SELECT 'history', first_month, date_diff('month', first_month, last_month) + 1, NULL, NULL
    FROM calendar
), counted AS (
    SELECT *, opening::DATE AS first_day, (opening + to_months(months::INT))::DATE - 1 AS last_day,
        (
            SELECT count(*) FROM placed_searches
            WHERE month_start >= opening AND month_start < opening + to_months(months::INT)
        ) AS searches
    FROM spans
)
SELECT window_name, first_day, last_day,
    CASE
        WHEN months = 1 THEN ''
        WHEN year(first_day) = year(last_day) THEN strftime(first_day, '%B to ')
        ELSE strftime(first_day, '%B %Y to ')
    END || strftime(last_day, '%B %Y') AS label,
    searches, searches / months AS per_month,
    searches / coalesce(fixed_days, last_day - first_day + 1) AS per_day,
    searches / weeks AS per_week
FROM counted
