-- uses: year_searches, categories
WITH kinds AS (
    SELECT category AS kind FROM categories UNION ALL SELECT 'all'
), monthly AS (
    SELECT kind, month_start, count(record_id) AS n, count(hit) AS k, count(*) FILTER (hit) AS h
    FROM kinds LEFT JOIN year_searches ON kind IN (category, 'all')
    GROUP BY ALL
), totals AS (
    SELECT kind AS category, sum(n)::BIGINT AS searches, sum(k)::BIGINT AS known,
        sum(h)::BIGINT AS hits, hits / nullif(known, 0) AS hit_rate,
        hits / nullif(searches, 0) AS hit_rate_of_all,
        median(h / nullif(k, 0)) AS median_monthly_rate
    FROM monthly
    GROUP BY kind
)
SELECT *
FROM totals
LEFT JOIN (
    SELECT category, rank() OVER (ORDER BY median_monthly_rate DESC)::INT AS rate_rank
    FROM totals
    WHERE category <> 'all' AND median_monthly_rate IS NOT NULL
) USING (category)
