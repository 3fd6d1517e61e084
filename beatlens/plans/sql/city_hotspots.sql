WITH size AS (
    SELECT 750 AS s
), surface AS (
    SELECT 'Citywide' AS map, q, r, count(*) FILTER (is_home) AS searches,
        coalesce(sum(kernel), 0) AS density
    FROM (SELECT DISTINCT q, r FROM {{borough_cells(size)}})
    LEFT JOIN {{cell_loads(size)}} USING (q, r)
    GROUP BY q, r
)
SELECT * EXCLUDE (map) FROM {{gi_star(surface)}}
