-- The opening figures for each value of the input's report column. The input's areas column is the
-- number of neighbourhoods in that report, and its area column a search's own if it is among them.
WITH objects AS (
    SELECT report, object_group AS top_object, count(*) AS top_count
    FROM $input
    GROUP BY report, object_group
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, object_group) = 1
), curve AS (
    SELECT report, row_number() OVER w / areas AS area_share,
        2 * sum(count(*)) OVER w > sum(count(*)) OVER (PARTITION BY report) AS past_half
    FROM $input
    WHERE area IS NOT NULL
    GROUP BY report, area, areas
    WINDOW w AS (PARTITION BY report ORDER BY count(*) DESC, area)
)
SELECT report, count(*) AS counted, top_object, top_count / count(*) AS top_object_share,
    avg((NOT hit)::INT) AS no_action_share, count(*) FILTER (hit) / count(*) AS hit_rate,
    concentration
FROM $input
JOIN objects USING (report)
LEFT JOIN (SELECT report, min(area_share) AS concentration FROM curve WHERE past_half GROUP BY ALL)
    USING (report)
GROUP BY report, top_object, top_count, concentration
