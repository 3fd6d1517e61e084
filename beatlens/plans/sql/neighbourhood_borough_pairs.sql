-- uses: area_edges, city_boroughs
WITH tiled AS (
    SELECT *, unnest(generate_series(
        floor(least(y1, y2) * 200)::BIGINT, floor(greatest(y1, y2) * 200)::BIGINT)) AS tile_y
    FROM (
        SELECT *, unnest(generate_series(
            floor(least(x1, x2) * 200)::BIGINT, floor(greatest(x1, x2) * 200)::BIGINT)) AS tile_x
        FROM area_edges
    )
), nearby AS (
    SELECT a.area_code AS one, b.area_code AS other, a.x1, a.y1, a.x2, a.y2,
        b.x1 AS x3, b.y1 AS y3, b.x2 AS x4, b.y2 AS y4
    FROM tiled AS a JOIN tiled AS b USING (tile_x, tile_y)
    WHERE a.layer_name = 'neighbourhood' AND b.layer_name = 'borough'
), starts AS (
    SELECT area_code AS owner, corners[1][1] AS x, corners[1][2] AS y FROM area_rings
), held AS (
    SELECT owner, area_code FROM starts JOIN {{containing_areas(starts)}} USING (x, y)
), meetings (neighbourhood_code, borough_code) AS (
    SELECT one, other FROM {{touching_segments(nearby)}}
    UNION SELECT owner, area_code FROM held
    UNION SELECT area_code, owner FROM held
)
SELECT neighbourhood_code, borough_code,
    count(*) OVER (PARTITION BY neighbourhood_code)::INT AS boroughs_met
FROM meetings
JOIN city_boroughs USING (borough_code)
JOIN area_boundaries ON area_code = neighbourhood_code AND layer_name = 'neighbourhood'
