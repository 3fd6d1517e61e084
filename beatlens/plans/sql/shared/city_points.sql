-- uses: placed_searches
SELECT * FROM placed_searches JOIN {{grid_metres(placed_searches)}} USING (longitude, latitude)
WHERE borough_code IS NOT NULL
