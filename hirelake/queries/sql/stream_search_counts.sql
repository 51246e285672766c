SELECT request_id,
    count(job_id) AS matches,
    count(*) FILTER (posted_date >= DATE '2026-03-01') AS recent_matches,
    first(job_id ORDER BY posted_date DESC, job_id) FILTER (posted_date IS NOT NULL)
        AS newest_job_id,
    max(posted_date) AS newest_date
FROM listing_requests asked
LEFT JOIN ${star_join} job
    ON (coalesce(asked.country, '') = '' OR lower(job.country) = lower(asked.country))
    AND (coalesce(asked.seniority, '') = '' OR job.seniority = lower(asked.seniority))
    AND (asked.salary_min IS NULL OR job.salary_min >= asked.salary_min)
    AND (asked.is_remote IS NULL OR job.is_remote = asked.is_remote)
GROUP BY request_id
