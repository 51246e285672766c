WITH paid AS (
    SELECT country, seniority, salary_min_usd AS pay,
        median(salary_min_usd) OVER (PARTITION BY seniority) AS everywhere
    FROM ${curate} WHERE isfinite(salary_min_usd) AND salary_min_usd > 0
)
SELECT country, seniority, count(*) AS postings, avg(pay) AS mean_usd,
    quantile_cont(pay, 0.25) AS p25_usd, median(pay) AS median_usd,
    quantile_cont(pay, 0.75) AS p75_usd, median(pay) / any_value(everywhere) AS pay_index
FROM paid GROUP BY ALL
