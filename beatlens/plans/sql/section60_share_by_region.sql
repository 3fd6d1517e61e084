-- uses: year_searches
WITH shares AS (
    SELECT region_name, count(*) AS searches,
        count(*) FILTER (category = 'weapons s60') / count(*) AS share
    FROM year_searches
    WHERE region_name IS NOT NULL AND category IN ('weapons s1', 'weapons s60')
        AND object_of_search <> 'crossbows'
    GROUP BY ALL
)
SELECT *, avg(share) OVER () AS mean_share, rank() OVER (ORDER BY share DESC)::INT AS share_rank,
    CASE
        WHEN share_rank = 1 THEN 'highest'
        WHEN share_rank = 2 THEN 'second highest'
        WHEN share_rank = count(*) OVER () THEN 'lowest'
        WHEN share_rank = count(*) OVER () - 1 THEN 'second lowest'
        WHEN share - mean_share > 0.05 THEN 'higher'
        WHEN mean_share - share > 0.05 THEN 'lower'
        ELSE 'similar'
    END AS standing
FROM shares
