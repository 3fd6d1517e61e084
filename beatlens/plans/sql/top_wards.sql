-- uses: year_searches
WITH counts AS (
    SELECT wards.*, count(*) AS searches
    FROM city_wards AS wards JOIN year_searches USING (ward_code)
    GROUP BY ALL
)
SELECT region_name,
    row_number() OVER (PARTITION BY region_name ORDER BY searches DESC, ward_code)::INT
        AS count_position,
    ward_code, ward_name, borough_name, searches
FROM {{with_citywide(counts)}}
QUALIFY count_position <= if(region_name = 'Citywide', 20, 10)
