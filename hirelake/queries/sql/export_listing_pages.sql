SELECT (row_no - 1) // 500 + 1 AS page, *
FROM (
    SELECT row_number() OVER (ORDER BY posted_date DESC NULLS FIRST, job_id) AS row_no, *
    FROM ${star_join}
)
