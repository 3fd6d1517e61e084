-- uses: year_searches, regions, build_borough_population
WITH residents AS (
    SELECT region_name, sum(people) AS people
    FROM build_borough_population JOIN borough_regions USING (borough_name)
    GROUP BY ALL
), rates AS (
    SELECT region_name, count(record_id) AS searches, people,
        1000 * count(record_id) / nullif(people, 0) AS search_rate
    FROM regions LEFT JOIN residents USING (region_name) LEFT JOIN year_searches USING (region_name)
    GROUP BY region_name, people
)
SELECT *, row_number() OVER (ORDER BY searches DESC, region_name)::INT AS count_position,
    if(search_rate IS NULL, NULL, rank() OVER (ORDER BY search_rate DESC))::INT AS rate_rank,
    if(search_rate IS NULL, NULL, rank() OVER (ORDER BY search_rate))::INT AS rate_rank_lowest,
    count(*) OVER ()::INT AS peers
FROM rates
