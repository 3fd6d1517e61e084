-- uses: area_rings
SELECT area_code, layer_name, polygon, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT area_code, layer_name, polygon, ring, unnest(corners[:-2]) AS a, unnest(corners[2:]) AS b
    FROM area_rings
)
