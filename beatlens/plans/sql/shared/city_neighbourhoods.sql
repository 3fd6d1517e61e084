-- uses: neighbourhood_borough_pairs
SELECT DISTINCT neighbourhood_code FROM neighbourhood_borough_pairs
