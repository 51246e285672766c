WITH dated AS (
    SELECT company, posted_date,
        date_trunc('month', min(posted_date) OVER (PARTITION BY company))::DATE AS cohort_month
    FROM ${star_join} WHERE company IS NOT NULL AND posted_date <= DATE '2026-03-31'
), sizes AS (
    SELECT cohort_month, count(DISTINCT company) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, posted_date)::INT AS months_since,
    count(*) AS job_count, count(DISTINCT company) AS active_companies, cohort_size,
    active_companies / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
