-- uses: placed_searches, ward_violence_recent
WITH recent AS (
    SELECT * FROM placed_searches
    WHERE month_start BETWEEN (SELECT min(from_month) FROM ward_violence_recent)
        AND (SELECT max(to_month) FROM ward_violence_recent)
), violence AS (
    SELECT ward_code, sum(crimes)::BIGINT AS crimes FROM ward_violence_recent GROUP BY ALL
)
SELECT ward_code, count(record_id) AS searches,
    count(*) FILTER (object_group = 'weapons') AS weapons_searches, crimes,
    searches / nullif(crimes, 0) AS searches_per_crime
FROM city_wards LEFT JOIN violence USING (ward_code) LEFT JOIN recent USING (ward_code)
GROUP BY ward_code, crimes
