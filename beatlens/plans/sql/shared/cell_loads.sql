-- What the report year's searches add to the cells of the input's size s.
-- uses: city_points, calendar
WITH reach AS (
    SELECT record_id, category, month_start, s, round(y / s / sqrt(0.75))::INT + dr AS r,
        round(x / s - r / 2)::INT + dq AS q,
        sqrt((x - s * (q + r / 2)) ^ 2 + (y - s * r * sqrt(3) / 2) ^ 2) AS d
    FROM city_points, $input, range(-2, 3) AS across (dq), range(-2, 3) AS up (dr)
    WHERE month_start >= (SELECT year_start FROM calendar)
)
SELECT category, month_start, q::INT AS q, r::INT AS r, (1 - (d / 1.5 / s) ^ 2) ^ 2 AS kernel,
    row_number() OVER (PARTITION BY record_id ORDER BY d, q, r) = 1 AS is_home
FROM reach
WHERE d < 1.5 * s
