-- uses: placed_searches, city_neighbourhoods
SELECT month_start, object_group, hit, listed.neighbourhood_code AS area,
    (SELECT count(*) FROM city_neighbourhoods) AS areas
FROM placed_searches LEFT JOIN city_neighbourhoods AS listed USING (neighbourhood_code)
