-- uses: ethnic_hit_rates, regions_and_city, categories
WITH residuals AS (
    SELECT region_name, category, nullif(sum(known) - count(*), 0) AS df,
        nullif(sum(hits * (1 - hit_rate) ^ 2 + (known - hits) * hit_rate ^ 2), 0) AS squares
    FROM ethnic_hit_rates
    GROUP BY ALL
), contrasts AS (
    SELECT region_name, category, own.ethnic_group, own.known, df,
        own.hit_rate - white.hit_rate AS risk_difference,
        sqrt(squares / df * (1 / own.known + 1 / white.known)) AS std_error,
        risk_difference / std_error AS t
    FROM ethnic_hit_rates AS own
    JOIN residuals USING (region_name, category)
    LEFT JOIN (SELECT * FROM ethnic_hit_rates WHERE ethnic_group = 'White') AS white
        USING (region_name, category)
)
SELECT region_name, category, ethnic_group, coalesce(known, 0) AS known, risk_difference,
    exp(risk_difference) AS exp_estimate, std_error, p_value,
    coalesce(p_value < 0.05 AND exp_estimate NOT BETWEEN 0.95 AND 1.05, false) AS significant
FROM (
    SELECT *, unnest(['Asian', 'Black', 'Mixed']) AS ethnic_group FROM regions_and_city, categories
) LEFT JOIN {{t_test(contrasts)}} USING (region_name, category, ethnic_group)
