-- uses: violations, point_places
WITH valid AS (
    SELECT * REPLACE (
        if(ends_with(legislation, '(section 60)'), 'offensive weapons', object_of_search)
            AS object_of_search)
    FROM numbered_records
    LEFT JOIN point_places USING (longitude, latitude)
    LEFT JOIN city_boroughs USING (borough_code)
    WHERE record_id NOT IN (SELECT record_id FROM violations) AND utc_day >= DATE '2018-01-01'
        AND (police_force <> 'Transport Police' OR borough_code IS NOT NULL)
), relabelled AS (
    SELECT valid.* REPLACE (coalesce(results.clean_label, 'unknown') AS outcome),
        coalesce(objects.clean_label, 'unknown') AS object_group
    FROM valid
    LEFT JOIN label_map AS objects
        ON objects.field_name = 'object_of_search' AND objects.raw_label = object_of_search
    LEFT JOIN label_map AS results
        ON results.field_name = 'outcome' AND results.raw_label = outcome
)
SELECT *,
    CASE
        WHEN object_group IN ('drugs', 'firearms', 'stolen goods') THEN object_group
        WHEN object_group = 'weapons' AND ends_with(legislation, '(section 60)') THEN 'weapons s60'
        WHEN object_group = 'weapons' AND ends_with(legislation, '(section 1)') THEN 'weapons s1'
    END AS category,
    nullif(outcome, 'unknown') <> 'no further action' AS hit,
    regexp_extract(self_defined_ethnicity, '^\pL*') AS ethnic_group,
    date_trunc('month', utc_day)::DATE AS month_start
FROM relabelled
