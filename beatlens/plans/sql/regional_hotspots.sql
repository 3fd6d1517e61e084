WITH size AS (
    SELECT 250 AS s
), surface AS (
    SELECT region_name AS map, q, r, count(*) FILTER (is_home) AS searches,
        coalesce(sum(kernel), 0) AS density
    FROM {{borough_cells(size)}} LEFT JOIN {{cell_loads(size)}} USING (q, r)
    WHERE region_name IS NOT NULL
    GROUP BY ALL
)
SELECT * RENAME (map AS region_name) FROM {{gi_star(surface)}}
