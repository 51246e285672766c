WITH named AS (
    SELECT country, company FROM ${market_postings} WHERE company IS NOT NULL
), counts AS (
    SELECT country, company, count(*) AS job_count FROM named WHERE country IS NOT NULL GROUP BY ALL
    UNION ALL SELECT NULL, company, count(*) FROM named GROUP BY company
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY job_count DESC, company) AS row_no,
    company, job_count, job_count / sum(job_count) OVER (PARTITION BY country) AS share
FROM counts
QUALIFY row_no <= 100
