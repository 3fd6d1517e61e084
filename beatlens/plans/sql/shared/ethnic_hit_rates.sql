-- uses: year_searches
SELECT region_name, category, ethnic_group, count(*) AS known, count(*) FILTER (hit) AS hits,
    hits / known AS hit_rate
FROM {{with_citywide(year_searches)}}
WHERE category IS NOT NULL AND hit IS NOT NULL AND ethnic_group IS NOT NULL
GROUP BY region_name, category, ethnic_group
