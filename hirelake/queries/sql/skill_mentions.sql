WITH postings AS (
    SELECT country, tags, lower(description) AS text, count(*) OVER (PARTITION BY country) AS total
    FROM ${tagged_postings}
), candidates AS MATERIALIZED (
    SELECT * FROM postings
    JOIN (SELECT DISTINCT unnest(tags) AS tag FROM postings) ON contains(text, tag)
)
SELECT country, tag, count(*) AS postings,
    count(*) FILTER (NOT list_contains(tags, tag)) AS untagged, count(*) / total AS share
FROM candidates
WHERE regexp_matches(text, '(^|[^\pL\p{Nd}])' || regexp_escape(tag) || '([^\pL\p{Nd}]|$)')
GROUP BY country, tag, total
