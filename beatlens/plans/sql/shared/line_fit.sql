-- The least-squares line of the input's y on x, per value of its other columns.
WITH sums AS (
    SELECT * EXCLUDE (x, y), count(y) AS n, sum(x) FILTER (y IS NOT NULL) AS sx, sum(y) AS sy,
        sum(x * x) FILTER (y IS NOT NULL) AS sxx, sum(x * y) AS sxy, sum(y * y) AS syy
    FROM $input
    GROUP BY ALL
), lines AS (
    SELECT *, if(n > 2, n - 2, NULL) AS df, n * sxx - sx * sx AS xx, n * sxy - sx * sy AS xy,
        n * syy - sy * sy AS yy, if(n > 2, if(abs(xy) < 1e-11, 0, xy) / xx, NULL) AS slope,
        (sy - slope * sx) / n AS intercept,
        sqrt(greatest(xx * yy - xy * xy, 0) / df) / xx AS std_error,
        slope / nullif(std_error, 0) AS t
    FROM sums
), tested AS (
    SELECT * REPLACE (if(std_error = 0 AND slope <> 0, 0, p_value) AS p_value)
    FROM {{t_test(lines)}}
)
SELECT *, if(p_value < 0.05, if(slope > 0, 'rising', 'falling'), 'flat') AS direction FROM tested
