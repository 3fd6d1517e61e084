-- uses: city_hotspots
WITH pool AS (
    SELECT q, r, density, 750 * (q + r / 2) AS x, 750 * r * sqrt(3) / 2 AS y,
        row_number() OVER (ORDER BY density DESC, q, r) AS place
    FROM city_hotspots
    WHERE significant
    QUALIFY place <= 50
), named AS (
    SELECT * FROM {{with_station(pool)}} QUALIFY place = min(place) OVER (PARTITION BY place_name)
)
SELECT row_number() OVER (ORDER BY place)::INT AS hotspot_number, q, r, density, station_id,
    place_name,
    hotspot_number || coalesce(['st', 'nd', 'rd'][hotspot_number], 'th') || '. ' || place_name
        AS label
FROM named
QUALIFY hotspot_number <= 12
