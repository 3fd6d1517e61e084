-- uses: city_boroughs
SELECT DISTINCT region_name FROM city_boroughs WHERE region_name IS NOT NULL
