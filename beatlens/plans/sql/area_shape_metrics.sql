-- uses: metre_edges
WITH boxed AS (
    SELECT *, min(x1) OVER w AS min_x, min(y1) OVER w AS min_y, max(x1) OVER w AS max_x,
        max(y1) OVER w AS max_y
    FROM metre_edges
    WINDOW w AS (PARTITION BY area_code)
), triangles AS (
    SELECT *, ((x1 - min_x) * (y2 - min_y) - (x2 - min_x) * (y1 - min_y)) / 2 AS signed,
        signed * sign(sum(signed) OVER (PARTITION BY area_code, polygon, ring))
            * if(ring = 1, 1, -1) AS size
    FROM boxed
)
SELECT area_code, layer_name, sum(size) AS area_m2,
    sum(size * (x1 + x2 + min_x) / 3) / sum(size) AS centroid_x,
    sum(size * (y1 + y2 + min_y) / 3) / sum(size) AS centroid_y, min_x, min_y, max_x, max_y
FROM triangles
GROUP BY ALL
