WITH uses AS (
    SELECT seq, date_trunc('week', posted_date)::DATE AS week_start, unnest(tags) AS tag
    FROM ${tagged_postings} WHERE posted_date IS NOT NULL
), counts AS (
    SELECT week_start, tag, count(*) AS postings FROM uses GROUP BY ALL
)
SELECT week_start, tag, postings, postings / tagged AS share,
    coalesce(earlier, 0) AS previous_postings
FROM counts
JOIN (SELECT week_start, count(DISTINCT seq) AS tagged FROM uses GROUP BY ALL) USING (week_start)
LEFT JOIN (SELECT week_start + 7 AS week_start, tag, postings AS earlier FROM counts)
    USING (week_start, tag)
