-- uses: edition_hotspots, city_residents, build_deprivation_ranks
WITH own AS (
    SELECT {'grain': grain, 'period_start': period_start} AS edition, *, gender AS sex
    FROM edition_months
    LEFT JOIN placed_searches USING (month_start)
    LEFT JOIN build_deprivation_ranks USING (neighbourhood_code)
), people_searched AS (
    SELECT * FROM own JOIN city_residents USING (sex, age_range, ethnic_group)
    WHERE search_type <> 'Vehicle search'
), strata_rates AS (
    SELECT edition, kind, sex, age_range, ethnic_group,
        1000 * sum(count(*)) OVER (PARTITION BY edition, kind) / everyone AS pooled,
        1000 * count(*) / nullif(people, 0) / pooled AS relative_rate
    FROM (SELECT *, unnest(['all', category]) AS kind FROM people_searched),
        (SELECT nullif(sum(people), 0) AS everyone FROM city_residents)
    GROUP BY edition, kind, sex, age_range, ethnic_group, people, everyone
), top_strata AS (
    SELECT DISTINCT ON (edition) * FROM strata_rates WHERE kind = 'all' AND relative_rate > 0
    ORDER BY relative_rate DESC, sex, age_range, ethnic_group
), peak_ratios AS (
    SELECT edition, max(relative_rate) AS peak_category_ratio
    FROM strata_rates WHERE kind <> 'all' GROUP BY ALL
), top_wards AS (
    SELECT DISTINCT ON (edition) edition, ward_code AS top_ward_code, count(*) AS peak
    FROM own WHERE ward_code IS NOT NULL GROUP BY ALL ORDER BY peak DESC, top_ward_code
), boroughs AS (
    SELECT edition, borough_code, count(*) AS n, count(*) FILTER (category = 'weapons s60') AS s60,
        2 * (sum(s60) OVER (PARTITION BY edition ORDER BY s60 DESC, borough_code) - s60)
            < sum(s60) OVER (PARTITION BY edition) AS in_majority
    FROM own WHERE borough_code IS NOT NULL GROUP BY edition, borough_code
), borough_figures AS (
    SELECT edition, first(borough_code ORDER BY n DESC, borough_code) AS top_borough_code,
        top_ward_code, sum((n < peak)::INT)::INT AS smaller_boroughs,
        count(*) FILTER (in_majority) AS majority
    FROM boroughs LEFT JOIN top_wards USING (edition)
    GROUP BY ALL
), totals AS (
    SELECT edition, grain, period_start, count(record_id) AS searches,
        count(*) FILTER (bucket <= 50) / nullif(count(longitude + latitude), 0) AS deprived_share
    FROM own
    GROUP BY ALL
)
SELECT grain, period_start, totals.searches, coalesce(pooled, 0) AS overall_rate, sex, age_range,
    ethnic_group, relative_rate, peak_category_ratio, top_borough_code, top_ward_code,
    smaller_boroughs, coalesce(majority, 0)::INT AS section60_boroughs, deprived_share,
    place_name AS top_place
FROM totals
LEFT JOIN top_strata USING (edition)
LEFT JOIN peak_ratios USING (edition)
LEFT JOIN borough_figures USING (edition)
LEFT JOIN (FROM edition_hotspots WHERE hotspot_number = 1) USING (grain, period_start)
