-- The input's rows whose segments (x1, y1)-(x2, y2) and (x3, y3)-(x4, y4) share a point.
SELECT * FROM $input
WHERE greatest(x1, x2) >= least(x3, x4) AND greatest(x3, x4) >= least(x1, x2)
    AND greatest(y1, y2) >= least(y3, y4) AND greatest(y3, y4) >= least(y1, y2)
    AND sign((x2 - x1) * (y3 - y1) - (y2 - y1) * (x3 - x1))
        * sign((x2 - x1) * (y4 - y1) - (y2 - y1) * (x4 - x1)) <= 0
    AND sign((x4 - x3) * (y1 - y3) - (y4 - y3) * (x1 - x3))
        * sign((x4 - x3) * (y2 - y3) - (y4 - y3) * (x2 - x3)) <= 0
