-- uses: outcome_gaps
SELECT * EXCLUDE (region_name, known), sum(significant::INT) OVER () > 5 AS varies
FROM outcome_gaps
WHERE region_name = 'Citywide' AND ethnic_group <> 'Mixed'
