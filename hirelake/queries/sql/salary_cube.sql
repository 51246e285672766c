SELECT grouping(country) = 1 AS any_country,
    grouping(seniority) = 1 AS any_seniority,
    grouping(is_remote) = 1 AS any_remote,
    country, seniority, is_remote,
    count(*) AS job_count,
    count(*) FILTER (isfinite(salary_min)) AS salaried,
    avg(salary_min * rate) FILTER (isfinite(salary_min)) AS avg_min_usd,
    avg(salary_max * rate) FILTER (isfinite(salary_min) AND isfinite(salary_max)) AS avg_max_usd
FROM ${market_postings}
GROUP BY CUBE (country, seniority, is_remote)
HAVING job_count > 0
