SELECT id AS job_id, min(id) OVER alike AS original_id, count(*) OVER alike AS copies, title
FROM fact_job_postings
WINDOW alike AS (
    PARTITION BY title, seniority, is_remote, salary_min, salary_max,
        company_id, location_id, date_id
)
QUALIFY job_id <> original_id
