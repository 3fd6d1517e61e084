-- uses: year_searches, regions, categories
WITH kinds AS (
    SELECT region_name, hit, unnest([category, 'all']) AS category
    FROM year_searches
    WHERE year_searches.category IS NOT NULL
), counts AS (
    SELECT region_name, category, count(hit) AS known, count(*) FILTER (hit) AS hits
    FROM {{with_citywide(kinds)}}
    GROUP BY ALL
), gaps AS (
    SELECT cells.region_name, cells.category, coalesce(own.known, 0) AS known,
        own.hits / nullif(own.known, 0) AS hit_rate,
        city.hits / nullif(city.known, 0) AS city_hit_rate,
        own.hits * city.known - city.hits * own.known AS gap, own.known * city.known AS common,
        if(gap > 0, 'higher', 'lower') AS side
    FROM (SELECT * FROM regions, (SELECT * FROM categories UNION ALL SELECT 'all')) AS cells
    LEFT JOIN counts AS own USING (region_name, category)
    LEFT JOIN counts AS city ON city.region_name = 'Citywide' AND city.category = cells.category
)
SELECT * EXCLUDE (gap, common, side),
    CASE
        WHEN 20 * abs(gap) > common THEN side
        WHEN 40 * abs(gap) > common THEN 'slightly ' || side
        WHEN 100 * abs(gap) > common THEN 'marginally ' || side
        WHEN common > 0 THEN 'about the same'
    END AS comparison
FROM gaps
