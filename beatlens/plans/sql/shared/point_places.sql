-- uses: city_boroughs, city_wards
WITH points AS (SELECT longitude AS x, latitude AS y FROM search_records)
SELECT x AS longitude, y AS latitude,
    min(area_code) FILTER (area_code IN (SELECT borough_code FROM city_boroughs)) AS borough_code,
    min(area_code) FILTER (area_code IN (SELECT ward_code FROM city_wards)) AS ward_code,
    min(area_code) FILTER (layer_name = 'neighbourhood') AS neighbourhood_code
FROM {{containing_areas(points)}}
GROUP BY x, y
