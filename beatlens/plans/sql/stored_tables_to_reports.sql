-- uses: city_annual_report, regional_reports, disparity_rates, regional_disparity_rates
-- uses: deprivation_share, top_wards, label_city_hotspots, label_regional_hotspots, long_run_series
WITH reports AS (
    SELECT 'Citywide' AS region_name, searches, annual_change, no_action_share, concentration,
        (SELECT max(overall_rate) FROM disparity_rates) AS overall_rate,
        (SELECT place_name FROM label_city_hotspots WHERE hotspot_number = 1) AS top_place,
        (SELECT last(change_from_start ORDER BY month_start) FROM long_run_series) AS long_run_change
    FROM city_annual_report
    UNION ALL
    SELECT region_name, searches, annual_change, no_action_share, concentration, overall_rate,
        place_name, NULL
    FROM regional_reports
    JOIN (SELECT DISTINCT region_name, overall_rate FROM regional_disparity_rates) USING (region_name)
    LEFT JOIN (FROM label_regional_hotspots WHERE hotspot_number = 1) USING (region_name)
)
SELECT region_name, (SELECT edition FROM city_annual_report) AS edition, reports.searches,
    annual_change, no_action_share, concentration, overall_rate, share AS deprived_share,
    ward_code AS top_ward_code, top_place, long_run_change
FROM reports
JOIN (FROM deprivation_share WHERE search_kind = 'all') USING (region_name)
LEFT JOIN (FROM top_wards WHERE count_position = 1) USING (region_name)
