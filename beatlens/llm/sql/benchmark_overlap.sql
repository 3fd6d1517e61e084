-- A match is a run of equal words on one diagonal of a document and an item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), words AS (
    SELECT is_item, id, least(len(words), 13) AS needed,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
), agreements AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, item.needed, doc.place,
        doc.place - item.place AS diagonal,
        doc.place - row_number() OVER (PARTITION BY doc.id, item.id, diagonal ORDER BY doc.place)
            AS run
    FROM words doc JOIN words item USING (word) WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, item_id, place, count(*) OVER (PARTITION BY id, item_id, diagonal, run) AS matched
    FROM agreements QUALIFY matched >= needed
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(max(matched), 0) AS longest_match
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
