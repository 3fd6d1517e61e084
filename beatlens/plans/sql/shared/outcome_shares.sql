-- uses: year_searches, categories, regions_and_city
WITH counts AS (
    SELECT region_name, category, outcome, count(*) AS n
    FROM {{with_citywide(year_searches)}}
    WHERE hit
    GROUP BY ALL
), modes AS (
    SELECT region_name, outcome AS modal FROM counts
    GROUP BY region_name, outcome
    QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY sum(n) DESC, outcome) = 1
), mix AS (
    SELECT region_name, category, outcome, coalesce(n, 0) AS searches,
        searches / sum(n) OVER (PARTITION BY region_name, category) AS share,
        outcome IS NOT DISTINCT FROM modal AS commonest
    FROM (
        SELECT *,
            unnest(['arrest', 'charged by post', 'fixed penalty', 'community/local resolution'])
                AS outcome
        FROM regions_and_city, categories
    )
    LEFT JOIN counts USING (region_name, category, outcome)
    LEFT JOIN modes USING (region_name)
)
SELECT *,
    commonest AND share IS NOT NULL AND row_number() OVER (w ORDER BY -share, category) = 1
        AS highest,
    commonest AND share IS NOT NULL AND row_number() OVER (w ORDER BY share, category) = 1 AS lowest
FROM mix
WINDOW w AS (PARTITION BY region_name, outcome)
