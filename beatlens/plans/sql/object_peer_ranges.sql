-- uses: year_searches
WITH placed AS (
    SELECT region_name, object_group AS sought FROM year_searches WHERE region_name IS NOT NULL
), shares AS (
    SELECT region_name, object_group, count(*) FILTER (sought = object_group) / count(*) AS share
    FROM placed, (SELECT DISTINCT sought AS object_group FROM placed)
    GROUP BY ALL
)
SELECT own.region_name, own.object_group, own.share, min(peer.share) AS peer_min,
    max(peer.share) AS peer_max, (peer_min + peer_max) / 2 AS peer_mid,
    (1 + count(*) FILTER (peer.share > own.share))::INT AS rank_highest,
    (1 + count(*) FILTER (peer.share < own.share))::INT AS rank_lowest,
    least(rank_highest, rank_lowest) <= 2 AND own.object_group NOT IN ('other', 'unknown')
        AS notable
FROM shares AS own
LEFT JOIN shares AS peer
    ON peer.object_group = own.object_group AND peer.region_name <> own.region_name
GROUP BY 1, 2, 3
