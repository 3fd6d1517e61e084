WITH size AS (
    SELECT 1000 AS s
)
SELECT q, r,
    count(*) FILTER (is_home AND month_start = (SELECT last_month FROM calendar)) AS searches
FROM (SELECT DISTINCT q, r FROM {{borough_cells(size)}}) LEFT JOIN {{cell_loads(size)}} USING (q, r)
GROUP BY q, r
