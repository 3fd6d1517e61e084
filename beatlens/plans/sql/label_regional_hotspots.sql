-- uses: regional_hotspots
WITH pool AS (
    SELECT region_name, q, r, density, 250 * (q + r / 2) AS x, 250 * r * sqrt(3) / 2 AS y,
        row_number() OVER (PARTITION BY region_name ORDER BY density DESC, q, r) AS place,
        percent_rank() OVER (PARTITION BY region_name ORDER BY density) AS percentile
    FROM regional_hotspots
    WHERE significant
    QUALIFY place <= 50
), named AS (
    SELECT * FROM {{with_station(pool)}}
    QUALIFY place = min(place) OVER (PARTITION BY region_name, place_name)
)
SELECT region_name,
    row_number() OVER (PARTITION BY region_name ORDER BY place)::INT AS hotspot_number,
    q, r, density, station_id, place_name,
    hotspot_number || coalesce(['st', 'nd', 'rd'][hotspot_number], 'th') || '. ' || place_name
        AS label
FROM named
WHERE percentile >= 0.5
QUALIFY hotspot_number <= 10
