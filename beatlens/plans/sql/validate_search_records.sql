-- uses: violations
SELECT rule_name, (SELECT count(*) FROM numbered_records) AS checked,
    count(record_id) AS violations, count(DISTINCT raw_label) AS bad_values,
    count(record_id) = 0 AS passed
FROM unnest([
    'police_force', 'search_type', 'gender', 'age_range', 'self_defined_ethnicity',
    'officer_defined_ethnicity', 'legislation', 'object_of_search', 'outcome', 'latitude',
    'longitude'
]) AS rules (rule_name)
LEFT JOIN violations ON field_name = rule_name
GROUP BY rule_name
