-- uses: monthly_search_series
WITH periods AS (
    SELECT region_name, grain, date_trunc(grain, month_start)::DATE AS period_start,
        sum(searches)::BIGINT AS searches
    FROM monthly_search_series, unnest(['month', 'quarter']) AS grains (grain)
    GROUP BY ALL
), changes AS (
    SELECT *, searches - lead(searches) OVER w AS difference, row_number() OVER w - 1 AS ago
    FROM periods
    WINDOW w AS (PARTITION BY region_name, grain ORDER BY period_start DESC)
)
SELECT region_name, grain, latest.period_start, latest.difference,
    coalesce(bool_and(abs(latest.difference) > abs(past.difference))
        FILTER (past.ago BETWEEN 1 AND 5), false) AS stands_out,
    if(stands_out, max(past.period_start) FILTER (abs(past.difference) > abs(latest.difference)),
        NULL) AS larger_period,
    stands_out AND larger_period IS NULL AS largest_on_record
FROM changes AS latest JOIN changes AS past USING (region_name, grain)
WHERE latest.ago = 0
GROUP BY 1, 2, 3, 4
