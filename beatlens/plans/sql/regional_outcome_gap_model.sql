-- uses: outcome_gaps
SELECT *, sum(significant::INT) OVER (PARTITION BY region_name) >= 8 AS varies
FROM outcome_gaps
WHERE region_name <> 'Citywide'
