-- uses: power_trends
SELECT * EXCLUDE (region_name) FROM power_trends WHERE region_name = 'Citywide'
