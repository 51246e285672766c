-- Every subset of every posting's tags, grown one tag at a time.
WITH RECURSIVE baskets AS (
    SELECT seq, unnest(tags) AS tag FROM ${tagged_postings}
), supports AS (
    SELECT *, count(DISTINCT seq) OVER () AS total,
        count(*) OVER (PARTITION BY tag) / count(DISTINCT seq) OVER () AS single
    FROM baskets
), subsets AS (
    SELECT seq, total, [tag] AS tags, single AS expected FROM supports
    UNION ALL
    SELECT seq, subsets.total, list_append(tags, tag), expected * single
    FROM subsets JOIN supports USING (seq) WHERE tag > tags[-1]
)
SELECT tags, count(*) AS postings, count(*) / total AS support, support / min(expected) AS lift
FROM subsets
WHERE len(tags) > 1
GROUP BY tags, total
HAVING postings >= 2 AND 100 * postings >= total
