-- The smooth curve through the input's y, at each month_start of each series.
WITH pairs AS (
    SELECT series, here.month_start, other.y, other.month_start - here.month_start AS gap,
        list_sort(list(abs(gap)) OVER w)[3 * count(*) OVER w // 4] AS radius,
        gap / radius AS u, pow(1 - pow(abs(u), 3), 3) AS w
    FROM $input AS here JOIN $input AS other USING (series)
    WINDOW w AS (PARTITION BY series, here.month_start)
), moments AS (
    SELECT series, month_start, sum(w) AS m0, sum(w * u) AS m1, sum(w * u ^ 2) AS m2,
        sum(w * u ^ 3) AS m3, sum(w * u ^ 4) AS m4, sum(w * y) AS y0, sum(w * y * u) AS y1,
        sum(w * y * u ^ 2) AS y2
    FROM pairs
    WHERE abs(gap) < radius
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT series, month_start,
    (y0 * (m2 * m4 - m3 * m3) - y1 * (m1 * m4 - m2 * m3) + y2 * (m1 * m3 - m2 * m2))
    / (m0 * (m2 * m4 - m3 * m3) - m1 * (m1 * m4 - m2 * m3) + m2 * (m1 * m3 - m2 * m2)) AS smooth
FROM moments
