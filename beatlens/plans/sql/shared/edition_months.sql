-- The months of each quarterly edition, and of the monthly one.
-- uses: months
SELECT 'quarter' AS grain, date_trunc('quarter', month_start)::DATE AS period_start, month_start
FROM months
WHERE in_history
UNION ALL
SELECT 'month', month_start, month_start FROM months WHERE ago = 0
