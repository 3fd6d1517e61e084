-- Tanh-sinh nodes and weights for integrals from 0 to 1.
SELECT 1 / (1 + exp(-pi() * sinh(k / 32))) AS node,
    pi() * cosh(k / 32) * node * (1 - node) / 32 AS node_weight
FROM generate_series(-100, 100) AS steps (k)
