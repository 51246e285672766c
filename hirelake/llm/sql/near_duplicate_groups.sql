WITH RECURSIVE split AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), elements AS (
    SELECT doc_id, count(*) OVER (PARTITION BY doc_id) AS size, shingle FROM shingles
), links AS (
    SELECT one.doc_id, one.size, other.doc_id AS other_id
    FROM elements AS one JOIN elements AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, size, other_id AS reached FROM links
    UNION
    SELECT reachable.doc_id, reachable.size, other_id
    FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, least(doc_id, min(reached)) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN reachable USING (doc_id)
GROUP BY doc_id
