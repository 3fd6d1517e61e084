WITH ranked AS (
    SELECT neighbourhood_code, rank() OVER (ORDER BY imd_score DESC) - 1 AS higher,
        greatest(count(*) OVER () - 1, 1) AS rivals
    FROM deprivation_scores
    WHERE NOT isnan(imd_score)
)
SELECT neighbourhood_code, imd_score, higher / rivals AS imd_perc,
    ceil(100 * higher / rivals)::INT AS bucket
FROM deprivation_scores LEFT JOIN ranked USING (neighbourhood_code)
