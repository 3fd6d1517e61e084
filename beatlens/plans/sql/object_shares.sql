-- uses: year_searches
SELECT object_group, count(*) AS searches, count(*) / sum(count(*)) OVER () AS share,
    round_even(sum(count(*)) OVER () / count(*), 0)::BIGINT AS one_in,
    row_number() OVER (
        ORDER BY object_group = 'unknown', object_group = 'other', count(*) DESC, object_group
    )::INT AS display_order
FROM year_searches
GROUP BY object_group
