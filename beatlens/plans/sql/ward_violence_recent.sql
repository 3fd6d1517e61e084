WITH monthly AS (
    SELECT *, strptime(heading, 'x%Y%m')::DATE AS month_start, max(month_start) OVER () AS to_month
    FROM ward_crime UNPIVOT INCLUDE NULLS (crimes FOR heading IN (COLUMNS('^x[0-9]{6}$')))
)
SELECT look_up_borough_name, ward_name, ward_code,
    (to_month - INTERVAL 2 MONTH)::DATE AS from_month, to_month,
    sum(coalesce(crimes, 0))::BIGINT AS crimes
FROM monthly
WHERE minor_text = 'Violence with Injury' AND month_start >= from_month
GROUP BY ALL
