SELECT job_id, country, seniority, salary_min,
    count(*) OVER peer_group AS peers,
    rank() OVER (peer_group ORDER BY salary_min) - 1 AS paid_less,
    percent_rank() OVER (peer_group ORDER BY salary_min) AS standing
FROM ${market_postings}
WHERE isfinite(salary_min) AND salary_min > 0
WINDOW peer_group AS (PARTITION BY country, seniority)
