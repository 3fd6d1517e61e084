-- uses: edition_months, city_points
WITH homes AS (
    SELECT month_start, round(y / 1000 / sqrt(0.75))::INT + dr AS r,
        round(x / 1000 - r / 2)::INT + dq AS q,
        (x - 1000 * (q + r / 2)) ^ 2 + (y - 1000 * r * sqrt(3) / 2) ^ 2 AS d
    FROM city_points, range(-1, 2) AS across (dq), range(-1, 2) AS up (dr)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY d, q, r) = 1
), pool AS (
    SELECT grain, period_start, q, r, count(*) AS searches,
        1000 * (q + r / 2) AS x, 1000 * r * sqrt(3) / 2 AS y,
        row_number() OVER (PARTITION BY grain, period_start ORDER BY searches DESC, q, r) AS place
    FROM homes JOIN edition_months USING (month_start)
    GROUP BY grain, period_start, q, r
    QUALIFY place <= 20
), named AS (
    SELECT * FROM {{with_station(pool)}}
    QUALIFY place = min(place) OVER (PARTITION BY grain, period_start, place_name)
)
SELECT grain, period_start,
    row_number() OVER (PARTITION BY grain, period_start ORDER BY place)::INT AS hotspot_number,
    q::INT AS q, r::INT AS r, searches, station_id, place_name,
    hotspot_number || coalesce(['st', 'nd', 'rd'][hotspot_number], 'th') || '. ' || place_name
        AS label
FROM named
QUALIFY hotspot_number <= 12
