-- The token counts and the add-one baseline of language_model_scores.
WITH RECURSIVE checksums AS (
    -- CRC-32 of the id's digits, one bit per step. 3988292384 is its reflected polynomial.
    SELECT doc_id, 0 AS step, 4294967295 AS register FROM documents
    UNION ALL
    SELECT doc_id, step + 1, xor(
        register >> 1,
        3988292384 * (xor(register, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1)
    )
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
), folds AS (
    SELECT doc_id, xor(register, 4294967295) % 7 = 2 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS body
    FROM checksums JOIN documents USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)
), tokens AS (
    -- The empty word stands for the end.
    SELECT doc_id, held_out, unnest(regexp_extract_all(body, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
