SELECT area_code AS borough_code, area_name AS borough_name, region_name
FROM area_boundaries LEFT JOIN borough_regions ON borough_name = area_name
WHERE layer_name = 'borough' AND starts_with(area_code, 'E09')
