-- uses: year_searches
SELECT breakdown, label, count(*) AS searches,
    count(*) / (SELECT count(*) FROM year_searches) AS share
FROM (UNPIVOT year_searches ON police_force, search_type INTO NAME breakdown VALUE label)
GROUP BY breakdown, label
