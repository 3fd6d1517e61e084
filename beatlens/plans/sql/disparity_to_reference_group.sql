-- uses: disparity_rates
SELECT sex, age_range, own.ethnic_group, own.search_rate, white.search_rate AS reference_rate,
    own.search_rate / nullif(white.search_rate, 0) AS rate_ratio,
    if(rate_ratio IS NULL, NULL, rank() OVER (ORDER BY rate_ratio DESC NULLS LAST))::INT
        AS ratio_rank
FROM disparity_rates AS own JOIN disparity_rates AS white USING (sex, age_range)
WHERE white.ethnic_group = 'White' AND own.ethnic_group <> 'White'
