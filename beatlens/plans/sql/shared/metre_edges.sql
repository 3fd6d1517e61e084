-- uses: area_edges
WITH corners AS (
    SELECT x1 AS longitude, y1 AS latitude FROM area_edges
), projected AS MATERIALIZED (
    SELECT * FROM {{grid_metres(corners)}}
)
SELECT area_code, layer_name, polygon, ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM area_edges AS edges
JOIN projected AS a ON a.longitude = edges.x1 AND a.latitude = edges.y1
JOIN projected AS b ON b.longitude = edges.x2 AND b.latitude = edges.y2
