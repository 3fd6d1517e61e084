-- Every window of 20 words is spelled out. A longer one repeats where such windows repeat in a row.
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT doc_id, place, array_to_string(list(word) OVER ahead, ' ') AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1)
), agreements AS (
    SELECT one.doc_id, other.doc_id AS partner, one.place - other.place AS diagonal,
        one.place - rank() OVER (PARTITION BY one.doc_id, partner, diagonal ORDER BY one.place)
            AS run
    FROM windows one JOIN windows other USING (passage) WHERE one.doc_id != partner OR diagonal != 0
), longest AS (
    SELECT doc_id, 20 << floor(log2(max(matched) // 20))::BIGINT AS reach
    FROM (SELECT *, count(*) + 19 AS matched FROM agreements GROUP BY ALL) GROUP BY doc_id
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
        AS kept_sha256,
    coalesce(max(reach), 0) AS longest_repeat
FROM documents LEFT JOIN longest USING (doc_id) LEFT JOIN words USING (doc_id)
    LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
