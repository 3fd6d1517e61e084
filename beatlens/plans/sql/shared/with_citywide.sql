-- Each input row under its own region, if it has one, and again under the city.
SELECT * FROM $input WHERE region_name IS NOT NULL
UNION ALL
SELECT * REPLACE ('Citywide' AS region_name) FROM $input
