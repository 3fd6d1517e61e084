-- uses: city_points
WITH locations AS (
    SELECT longitude, latitude, count(*) AS searches, x, y FROM city_points GROUP BY ALL
)
SELECT * EXCLUDE (x, y) FROM {{with_station(locations)}}
