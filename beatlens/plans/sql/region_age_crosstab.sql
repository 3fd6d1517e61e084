-- uses: year_searches, regions_and_city
WITH people AS (
    SELECT * FROM year_searches WHERE search_type <> 'Vehicle search'
), counts AS (
    SELECT region_name, count(*) FILTER (age_range IN ('under 10', '10-17')) AS under_18,
        count(*) FILTER (age_range = '18-24') AS aged_18_24,
        count(*) FILTER (age_range NOT IN ('under 10', '10-17', '18-24')) AS over_24,
        count(age_range) AS searches, under_18 / nullif(searches, 0) AS under_18_share
    FROM regions_and_city LEFT JOIN {{with_citywide(people)}} USING (region_name)
    GROUP BY region_name
), compared AS (
    SELECT own.region_name, rank() OVER (ORDER BY own.under_18_share DESC)::INT AS share_rank,
        own.under_18 * city.searches - city.under_18 * own.searches AS gap,
        if(50 * abs(gap) > own.searches * city.searches, if(gap > 0, 'higher', 'lower'), 'similar')
            AS versus_city
    FROM counts AS own, counts AS city
    WHERE city.region_name = 'Citywide' AND own.region_name <> 'Citywide' AND own.searches > 0
)
SELECT * EXCLUDE (gap) FROM counts LEFT JOIN compared USING (region_name)
