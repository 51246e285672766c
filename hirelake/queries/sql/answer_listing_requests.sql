SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY posted_date DESC NULLS FIRST, job_id)
        AS row_no,
    job.*
FROM listing_requests asked
JOIN ${star_join} job
    ON (coalesce(asked.country, '') = '' OR lower(job.country) = lower(asked.country))
    AND (coalesce(asked.seniority, '') = '' OR job.seniority = lower(asked.seniority))
    AND (asked.salary_min IS NULL OR job.salary_min >= asked.salary_min)
    AND (asked.is_remote IS NULL OR job.is_remote = asked.is_remote)
WHERE coalesce(page_limit, 100) BETWEEN 0 AND 500 AND coalesce(page_offset, 0) >= 0
QUALIFY row_no - coalesce(page_offset, 0) BETWEEN 1 AND coalesce(page_limit, 100)
