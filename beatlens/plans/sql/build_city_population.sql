-- uses: build_borough_population
SELECT * EXCLUDE (borough_name) FROM build_borough_population WHERE borough_name = 'Citywide'
