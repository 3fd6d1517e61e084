-- uses: profiles
SELECT * FROM profiles WHERE region_name <> 'Citywide'
