-- Scores the input's cells (map, q, r, searches, density) within each map.
-- uses: quadrature
WITH neighbourhoods AS (
    SELECT map, q + dq AS q, r + dr AS r, count(*) AS w, sum(searches) AS held
    FROM $input, (VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)) AS s (dq, dr)
    GROUP BY 1, 2, 3
), maps AS (
    SELECT map, count(*) AS n, avg(searches) AS m, stddev_pop(searches) AS sd
    FROM $input
    GROUP BY ALL
), scored AS (
    SELECT map, q, r, searches, density,
        (held - m * w) / nullif(sd * sqrt((n * w - w * w) / (n - 1)), 0) AS z_score
    FROM $input JOIN neighbourhoods USING (map, q, r) JOIN maps USING (map)
), tails AS (
    SELECT z_score,
        sum(node_weight * 10 * exp(-((abs(z_score) + 10 * node) ^ 2) / 2)) * sqrt(2 / pi())
            AS p_value
    FROM (SELECT DISTINCT z_score FROM scored), quadrature
    GROUP BY ALL
)
SELECT *, coalesce(z_score > 0 AND p_value < 0.05, false) AS significant
FROM scored LEFT JOIN tails USING (z_score)
