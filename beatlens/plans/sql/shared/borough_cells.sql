-- The hexagons of the input's size s that meet each borough: by a side that an edge touches, by
-- their centre, or by holding a corner of the borough.
-- uses: metre_edges, city_boroughs
WITH edges AS (
    SELECT *, s * sqrt(3) / 2 AS h FROM metre_edges JOIN city_boroughs ON borough_code = area_code,
        $input
), edge_rows AS (
    SELECT *, unnest(generate_series(
        floor(least(y1, y2) / h)::INT, ceil(greatest(y1, y2) / h)::INT)) AS r
    FROM edges
), cells AS (
    SELECT *, s * (q + r / 2) AS x, s * r * sqrt(3) / 2 AS y
    FROM (
        SELECT borough_code, region_name, s, r, unnest(generate_series(
            floor(min(least(x1, x2)) / s - r / 2)::INT, ceil(max(greatest(x1, x2)) / s - r / 2)::INT
        )) AS q
        FROM edge_rows
        GROUP BY borough_code, region_name, s, r
    )
), pairs AS (
    SELECT cells.*, x1, y1, x2, y2 FROM cells JOIN edge_rows USING (borough_code, r)
), sides AS (
    SELECT *, x + s / sqrt(3) * sin(k * pi() / 3) AS x3, y + s / sqrt(3) * cos(k * pi() / 3) AS y3,
        x + s / sqrt(3) * sin((k + 1) * pi() / 3) AS x4,
        y + s / sqrt(3) * cos((k + 1) * pi() / 3) AS y4
    FROM pairs, range(6) AS corners (k)
    WHERE x BETWEEN least(x1, x2) - s AND greatest(x1, x2) + s
)
SELECT region_name, s, q::INT AS q, r::INT AS r, x, y FROM {{touching_segments(sides)}}
UNION
SELECT region_name, s, q::INT, r::INT, x, y
FROM pairs
GROUP BY borough_code, region_name, s, q, r, x, y
HAVING bit_xor(((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))::INT) = 1
    OR bool_or(2 * abs(x1 - x) <= s AND abs(x1 - x) + sqrt(3) * abs(y1 - y) <= s)
