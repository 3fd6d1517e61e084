SELECT ward_code, area_name AS ward_name, borough_code, borough_name, region_name
FROM area_boundaries
JOIN ward_lookup ON ward_code = area_code
LEFT JOIN borough_regions USING (borough_name)
WHERE layer_name = 'ward' AND starts_with(borough_code, 'E09')
