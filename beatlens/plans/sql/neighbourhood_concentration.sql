-- uses: year_searches, city_neighbourhoods
WITH curve AS (
    SELECT neighbourhood_code, count(record_id) AS searches,
        row_number() OVER w::INT AS count_position,
        row_number() OVER w / count(*) OVER () AS area_share,
        sum(count(record_id)) OVER w / nullif(sum(count(record_id)) OVER (), 0) AS running_share
    FROM city_neighbourhoods LEFT JOIN year_searches USING (neighbourhood_code)
    GROUP BY neighbourhood_code
    WINDOW w AS (ORDER BY count(record_id) DESC, neighbourhood_code)
)
SELECT *, count_position IS NOT DISTINCT FROM
    (SELECT min(count_position) FROM curve WHERE running_share > 0.5) AS half_point
FROM curve
