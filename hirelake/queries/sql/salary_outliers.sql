WITH compared AS (
    SELECT job_id, country, seniority, salary_min, salary_max,
        median(salary_min) FILTER (salary_min > 0) OVER (PARTITION BY country, seniority)
            AS peer_median
    FROM ${market_postings} WHERE isfinite(salary_min)
)
SELECT *,
    CASE
        WHEN salary_min <= 0 THEN 'not_positive'
        WHEN isfinite(salary_max) AND salary_max < salary_min THEN 'swapped'
        WHEN 3 * salary_min < peer_median THEN 'low'
        WHEN salary_min > 3 * peer_median THEN 'high'
    END AS issue
FROM compared WHERE issue IS NOT NULL
