-- Adds the two-sided p_value of the input's t and df, by integrating the density.
-- uses: quadrature
SELECT * EXCLUDE (angle, stretch),
    2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * stretch * (
        SELECT sum(node_weight * pow(abs(cos(angle + stretch * node)), df - 1)) FROM quadrature
    ) AS p_value
FROM (
    SELECT *, atan(abs(t) / sqrt(df)) AS angle, least(pi() / 2 - angle, 12 / sqrt(df)) AS stretch
    FROM $input
)
