-- uses: year_searches
WITH counts AS (
    SELECT borough_code, count(*) FILTER (category = 'weapons s60') AS searches
    FROM city_boroughs LEFT JOIN year_searches USING (borough_code)
    GROUP BY ALL
)
SELECT *, row_number() OVER w::INT AS count_position,
    searches / nullif(sum(searches) OVER (), 0) AS share,
    sum(searches) OVER w / nullif(sum(searches) OVER (), 0) AS running_share,
    2 * (sum(searches) OVER w - searches) < sum(searches) OVER () AS in_majority,
    searches = 0 AS unused
FROM counts
WINDOW w AS (ORDER BY searches DESC, borough_code)
