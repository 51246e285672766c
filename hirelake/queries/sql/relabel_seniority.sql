SELECT id AS job_id, title, seniority AS old_seniority,
    CASE
        WHEN regexp_matches(title, '(?i)mid[^\r\n]level|pleno|middle') THEN 'mid'
        WHEN regexp_matches(title, '(?i)junior|jr|entry[^\r\n]level|associate|trainee|intern')
            THEN 'junior'
        WHEN regexp_matches(title, '(?i)senior|sr|lead|principal|staff') THEN 'senior'
        ELSE 'mid'
    END AS new_seniority
FROM fact_job_postings
WHERE seniority IS DISTINCT FROM new_seniority
