WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY company, title) AS uses
    FROM ${market_postings} WHERE company IS NOT NULL
)
SELECT company,
    count(*) AS job_count,
    count(*) FILTER (is_remote) AS remote_count,
    count(DISTINCT country) AS countries,
    min(posted_date) AS first_posted,
    max(posted_date) AS last_posted,
    count(*) FILTER (posted_date BETWEEN '2026-03-02' AND '2026-03-31') AS recent_count,
    count(*) FILTER (posted_date BETWEEN '2026-01-31' AND '2026-03-01') AS prior_count,
    median(salary_min * rate) FILTER (isfinite(salary_min) AND salary_min > 0) AS median_min_usd,
    first(title ORDER BY uses DESC, title) FILTER (title IS NOT NULL) AS top_title
FROM named GROUP BY company
