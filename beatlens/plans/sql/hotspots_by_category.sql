-- uses: categories
WITH size AS (
    SELECT 750 AS s
), surface AS (
    SELECT category AS map, q, r, count(*) FILTER (is_home) AS searches,
        coalesce(sum(kernel), 0) AS density
    FROM (SELECT DISTINCT category, q, r FROM categories, {{borough_cells(size)}})
    LEFT JOIN {{cell_loads(size)}} USING (category, q, r)
    GROUP BY ALL
)
SELECT * RENAME (map AS category) FROM {{gi_star(surface)}}
