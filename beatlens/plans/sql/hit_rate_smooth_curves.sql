-- uses: placed_searches
WITH points AS (
    SELECT category AS series, month_start, count(*) AS known, count(*) FILTER (hit) AS hits,
        hits / known AS y
    FROM placed_searches
    WHERE category IS NOT NULL AND hit IS NOT NULL
    GROUP BY category, month_start
)
SELECT series AS category, month_start, known, hits, y AS hit_rate, smooth
FROM points LEFT JOIN {{local_quadratic(points)}} USING (series, month_start)
