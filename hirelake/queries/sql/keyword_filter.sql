WITH titled AS (
    SELECT seq, id, coalesce(nullif(title, ''), position, '') AS title, tags,
        ['airflow', 'analyst', 'data', 'engineer', 'pipeline', 'python', 'spark'] AS sought
    FROM raw_postings
)
SELECT seq, id, title, tags,
    list_filter(sought, lambda word:
        contains(lower(title), word)
        OR len(list_filter(tags, lambda tag: contains(lower(tag), word))) > 0
    ) AS keywords,
    len(list_filter(sought, lambda word: contains(lower(title), word))) > 0 AS title_match
FROM titled
WHERE len(keywords) > 0
