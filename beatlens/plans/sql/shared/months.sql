-- Every month up to the last, with how many months ago it was.
-- uses: calendar
SELECT month_start, date_diff('month', month_start, last_month) AS ago,
    month_start >= first_month AS in_history
FROM (
    SELECT *, unnest(generate_series(DATE '2009-01-01', last_month, INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM calendar
)
