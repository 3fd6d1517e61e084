-- uses: regional_hotspots
WITH RECURSIVE hot AS (
    SELECT * FROM regional_hotspots WHERE significant
), reached (region_name, q, r, origin) AS (
    SELECT region_name, q, r, [q, r] FROM hot
    UNION
    SELECT region_name, hot.q, hot.r, origin
    FROM reached JOIN hot USING (region_name)
    WHERE abs(hot.q - reached.q) <= 1 AND abs(hot.r - reached.r) <= 1
        AND abs(hot.q + hot.r - reached.q - reached.r) <= 1
), totals AS (
    SELECT region_name, sum(searches) AS everything FROM regional_hotspots GROUP BY ALL
)
SELECT region_name, origin[1] AS zone_q, origin[2] AS zone_r, count(*) AS cells,
    sum(searches)::BIGINT AS searches, max(density) AS peak_density,
    sum(searches) / everything AS share
FROM hot
JOIN (SELECT region_name, q, r, min(origin) AS origin FROM reached GROUP BY ALL)
    USING (region_name, q, r)
JOIN totals USING (region_name)
GROUP BY region_name, origin, everything
