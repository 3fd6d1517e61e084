-- uses: year_searches, regions_and_city, categories, build_deprivation_ranks
WITH kinds AS (
    SELECT record_id, region_name, bucket,
        unnest(['all', coalesce(category, if(object_group = 'weapons', 'weapons s1', NULL))])
            AS search_kind
    FROM year_searches LEFT JOIN build_deprivation_ranks USING (neighbourhood_code)
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), counts AS (
    SELECT region_name, search_kind, count(record_id) AS searches,
        count(*) FILTER (bucket <= 50) AS deprived, deprived / nullif(searches, 0) AS share
    FROM (
        SELECT * FROM regions_and_city, (SELECT 'all' AS search_kind UNION ALL FROM categories)
    ) LEFT JOIN {{with_citywide(kinds)}} USING (region_name, search_kind)
    GROUP BY region_name, search_kind
)
SELECT own.*,
    if(own.search_kind = 'all', 100 * own.deprived > 55 * own.searches,
        row_number() OVER (
            PARTITION BY region_name
            ORDER BY own.search_kind = 'all', own.share DESC, own.search_kind
        ) = 1 AND 100 * (own.deprived * whole.searches - whole.deprived * own.searches)
            > 3 * own.searches * whole.searches) AS notable
FROM counts AS own JOIN counts AS whole USING (region_name)
WHERE whole.search_kind = 'all'
