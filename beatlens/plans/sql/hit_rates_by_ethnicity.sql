-- uses: ethnic_hit_rates
SELECT * FROM ethnic_hit_rates QUALIFY min(hits) OVER (PARTITION BY region_name, category) >= 10
