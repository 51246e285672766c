WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), words AS (
    SELECT side, id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM split
), passages AS (
    SELECT side, id, n_words, place,
        list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS passage
    FROM words
), item_windows AS (
    SELECT id, len(passage) AS size, passage
    FROM passages
    WHERE side = 'item' AND len(passage) = least(n_words, 13)
), document_windows AS (
    SELECT id, place, passage[:size] AS passage
    FROM passages, (SELECT DISTINCT size FROM item_windows)
    WHERE side = 'document'
), hit_words AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(place, place + size)) AS word
    FROM document_windows AS found JOIN item_windows AS item USING (passage)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE side = 'document'
