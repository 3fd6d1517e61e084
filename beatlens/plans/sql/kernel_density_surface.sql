WITH size AS (
    SELECT 250 AS s
)
SELECT q, r, coalesce(sum(kernel), 0) AS density
FROM (SELECT DISTINCT q, r FROM {{borough_cells(size)}}) LEFT JOIN {{cell_loads(size)}} USING (q, r)
GROUP BY q, r
