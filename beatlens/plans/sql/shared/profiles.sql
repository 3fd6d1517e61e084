-- uses: year_searches
WITH people AS (
    SELECT region_name, if(gender IN ('male', 'female'), gender, NULL) AS gender, age_range AS age,
        if(self_defined_ethnicity = 'Other ethnic group - Not stated', 'not stated', ethnic_group)
            AS ethnicity
    FROM {{with_citywide(year_searches)}}
    WHERE search_type <> 'Vehicle search'
), counts AS (
    SELECT region_name, breakdown, label, count(*) AS searches,
        if(label = 'not stated', NULL, count(*)) AS stated
    FROM (UNPIVOT people ON gender, age, ethnicity INTO NAME breakdown VALUE label)
    GROUP BY region_name, breakdown, label
)
SELECT * EXCLUDE (stated), searches / sum(searches) OVER w AS share,
    stated / sum(stated) OVER w AS valid_share
FROM counts
WINDOW w AS (PARTITION BY region_name, breakdown)
