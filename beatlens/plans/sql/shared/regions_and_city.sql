-- uses: regions
SELECT region_name FROM regions UNION ALL SELECT 'Citywide'
