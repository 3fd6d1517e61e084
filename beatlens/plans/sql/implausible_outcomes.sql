-- uses: year_searches
SELECT region_name, category, count(*) FILTER (outcome = 'fixed penalty') AS penalties,
    count(*) AS formal_outcomes, penalties / formal_outcomes AS share
FROM {{with_citywide(year_searches)}}
WHERE category IN ('firearms', 'weapons s1', 'weapons s60')
    AND outcome IN ('arrest', 'charged by post', 'fixed penalty', 'community/local resolution')
GROUP BY region_name, category
HAVING penalties >= 10
