WITH size AS (
    SELECT 750 AS s
), grid AS (
    SELECT DISTINCT q, r, x, y FROM {{borough_cells(size)}}
)
SELECT a.q, a.r, b.q AS neighbour_q, b.r AS neighbour_r,
    sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m,
    count(*) OVER (PARTITION BY a.q, a.r)::INT AS neighbours
FROM grid AS a JOIN grid AS b ON b.y BETWEEN a.y - 1125 AND a.y + 1125
WHERE distance_m <= 1125
