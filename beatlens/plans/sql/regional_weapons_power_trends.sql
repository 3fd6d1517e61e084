-- uses: power_trends
SELECT * FROM power_trends WHERE region_name <> 'Citywide'
