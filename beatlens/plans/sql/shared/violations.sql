-- uses: numbered_records
SELECT record_id, field_name, raw_label
FROM (
    UNPIVOT numbered_records
    ON search_type, gender, age_range, self_defined_ethnicity, officer_defined_ethnicity,
        legislation, object_of_search, outcome
    INTO NAME field_name VALUE raw_label
) ANTI JOIN label_map USING (field_name, raw_label)
UNION ALL
SELECT record_id, 'search_type', NULL FROM numbered_records WHERE search_type IS NULL
UNION ALL
SELECT record_id, 'latitude', latitude::VARCHAR FROM numbered_records WHERE abs(latitude) > 90
UNION ALL
SELECT record_id, 'longitude', longitude::VARCHAR FROM numbered_records WHERE abs(longitude) > 180
