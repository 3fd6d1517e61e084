-- uses: object_index_series
WITH points AS (
    SELECT *, object_group AS series, searches AS y FROM object_index_series
)
SELECT object_group, month_start, searches, smooth
FROM points LEFT JOIN {{local_quadratic(points)}} USING (series, month_start)
