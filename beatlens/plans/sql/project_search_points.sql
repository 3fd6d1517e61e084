SELECT longitude, latitude, count(*) AS records, x, y
FROM search_records LEFT JOIN {{grid_metres(search_records)}} USING (longitude, latitude)
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
