-- uses: profiles
SELECT * EXCLUDE (region_name) FROM profiles WHERE region_name = 'Citywide'
