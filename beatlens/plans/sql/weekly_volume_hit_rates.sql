-- uses: placed_searches
WITH weeks AS (
    SELECT category, date_trunc('week', utc_day)::DATE AS week_start, count(*) AS searches,
        count(*) FILTER (hit) AS hits
    FROM placed_searches
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *, hits / searches AS hit_rate,
    round(quantile_cont(searches, 0.025) OVER (PARTITION BY category), 10) AS low_bound,
    round(quantile_cont(searches, 0.975) OVER (PARTITION BY category), 10) AS high_bound
FROM weeks
QUALIFY searches BETWEEN low_bound AND high_bound
