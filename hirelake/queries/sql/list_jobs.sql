SELECT row_number() OVER (ORDER BY posted_date DESC NULLS FIRST, job_id) AS row_no, *
FROM ${star_join}
WHERE lower(country) = 'us' AND seniority = 'senior' AND salary_min >= 100000 AND NOT is_remote
QUALIFY row_no BETWEEN 6 AND 105
ORDER BY row_no
