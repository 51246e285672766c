WITH paid AS (
    SELECT tags, salary_min_usd AS pay,
        salary_min_usd / median(salary_min_usd) OVER (PARTITION BY country, seniority) AS ratio
    FROM ${tagged_postings} WHERE isfinite(salary_min_usd) AND salary_min_usd > 0
)
SELECT tag, count(*) AS postings, median(pay) AS median_usd, median(ratio) AS premium
FROM (SELECT unnest(tags) AS tag, pay, ratio FROM paid)
GROUP BY tag
