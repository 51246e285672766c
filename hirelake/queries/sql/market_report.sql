-- The report that ends a daily run, for raw postings that are the records it landed.
SELECT country, seniority, count(*) AS postings,
    count(*) FILTER (is_remote) AS remote_postings,
    count(DISTINCT company) AS companies,
    count(salary_min) AS job_count,
    avg(salary_min) FILTER (isfinite(salary_min)) AS avg_min,
    avg(salary_max) FILTER (salary_min IS NOT NULL AND isfinite(salary_max)) AS avg_max,
    max(posted_date) AS newest_posted
FROM ${curate}
GROUP BY ALL
