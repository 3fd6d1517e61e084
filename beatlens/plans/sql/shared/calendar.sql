-- uses: placed_searches
SELECT (SELECT min(month_start) FROM placed_searches) AS first_month,
    date_trunc('month', max(utc_day))::DATE AS last_month,
    (last_month - INTERVAL 11 MONTH)::DATE AS year_start
FROM numbered_records
