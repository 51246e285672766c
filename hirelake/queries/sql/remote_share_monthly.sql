WITH dated AS (
    SELECT *, CASE WHEN isfinite(salary_min) AND salary_min > 0 THEN salary_min END AS pay
    FROM ${market_postings} WHERE posted_date IS NOT NULL
)
SELECT country, date_trunc('month', posted_date)::DATE AS month_start,
    count(*) AS job_count,
    count(*) FILTER (is_remote) AS remote_count,
    count(*) FILTER (NOT is_remote) AS onsite_count,
    avg(is_remote::INT) AS remote_share,
    avg(pay) FILTER (is_remote) / avg(pay) FILTER (NOT is_remote) AS pay_ratio
FROM dated GROUP BY ALL
