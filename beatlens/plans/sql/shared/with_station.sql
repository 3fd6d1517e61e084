-- Adds the nearest station to each distinct row of the input, which has x and y.
-- uses: station_points
SELECT * EXCLUDE (best), best.station_id, best.place_name, best.distance_m
FROM (
    SELECT points.*, min({
        'distance_m': sqrt((x - station_x) ^ 2 + (y - station_y) ^ 2),
        'station_id': station_id,
        'place_name': place_name
    }) AS best
    FROM $input AS points LEFT JOIN station_points ON true
    GROUP BY ALL
)
