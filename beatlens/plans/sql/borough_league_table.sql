-- uses: year_searches, build_borough_population
WITH counts AS (
    SELECT borough_code, boroughs.borough_name, count(record_id) AS searches
    FROM city_boroughs AS boroughs LEFT JOIN year_searches USING (borough_code)
    GROUP BY ALL
), rates AS (
    SELECT counts.*, searches / 12 AS per_month, people,
        1000 * searches / nullif(people, 0) AS search_rate,
        row_number() OVER (ORDER BY searches DESC, borough_code)::INT AS count_position
    FROM counts
    LEFT JOIN (
        SELECT borough_name, sum(people) AS people FROM build_borough_population GROUP BY ALL
    ) USING (borough_name)
)
SELECT *,
    if(search_rate IS NULL, NULL, rank() OVER (ORDER BY search_rate DESC))::INT AS rate_rank,
    CASE
        WHEN count_position <= 3 THEN 'top'
        WHEN count_position > count(*) OVER () - 3 THEN 'bottom'
    END AS standing
FROM rates
