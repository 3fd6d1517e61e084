-- uses: top_wards
WITH boroughs AS (
    SELECT borough_code, count(*) AS n
    FROM year_searches
    WHERE borough_code IS NOT NULL
    GROUP BY ALL
), wards AS (
    SELECT sum(count(*)) OVER (ORDER BY count(*), ward_code) AS running
    FROM year_searches
    WHERE ward_code IS NOT NULL
    GROUP BY ward_code
)
SELECT region_name, ward_code, searches,
    (SELECT count(*)::INT FROM boroughs WHERE n < searches) AS smaller_boroughs,
    (
        SELECT coalesce(string_agg(borough_code, ',' ORDER BY borough_code), '')
        FROM boroughs WHERE n < searches
    ) AS smaller_borough_codes,
    (SELECT count(*)::INT FROM wards WHERE running < searches) AS quiet_wards
FROM top_wards
WHERE count_position = 1
