-- Every area that holds each distinct (x, y) of the input, borders included.
-- uses: area_edges
SELECT x, y, area_code, layer_name
FROM (SELECT DISTINCT x, y, floor(y * 500) AS band FROM $input)
JOIN (
    SELECT *, unnest(generate_series(
        floor(least(y1, y2) * 500)::BIGINT, floor(greatest(y1, y2) * 500)::BIGINT)) AS band
    FROM (SELECT *, min(x1) OVER (PARTITION BY area_code) AS west FROM area_edges)
) USING (band)
WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2) AND x BETWEEN west AND greatest(x1, x2)
GROUP BY ALL
HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x >= least(x1, x2))
    OR bit_xor(((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))::INT) = 1
