WITH shapes AS (
    SELECT area_code, layer_name,
        CASE WHEN (geojson ->> 'type') = 'Polygon'
            THEN [CAST(geojson -> 'coordinates' AS DOUBLE[][][])]
            ELSE CAST(geojson -> 'coordinates' AS DOUBLE[][][][])
        END AS shape
    FROM area_boundaries
), polygons AS (
    SELECT area_code, layer_name, generate_subscripts(shape, 1) AS polygon, unnest(shape) AS rings
    FROM shapes
)
SELECT area_code, layer_name, polygon, generate_subscripts(rings, 1) AS ring,
    unnest(rings) AS corners
FROM polygons
