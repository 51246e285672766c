WITH pay AS (
    SELECT country, date_trunc('month', posted_date)::DATE AS month_start, lower(title) AS job,
        seniority, count(*) AS facts, median(salary_min) AS pay
    FROM ${market_postings}
    WHERE isfinite(salary_min) AND salary_min > 0
        AND title IS NOT NULL AND country IS NOT NULL AND posted_date IS NOT NULL
    GROUP BY ALL
), ratios AS (
    SELECT now.country, now.month_start, now.facts,
        max(now.pay / before.pay) FILTER (before.month_start + INTERVAL 1 MONTH = now.month_start)
            AS on_month,
        max(now.pay / before.pay) FILTER (before.month_start + INTERVAL 1 YEAR = now.month_start)
            AS on_year
    FROM pay AS now JOIN pay AS before
        ON now.country = before.country AND now.job = before.job
        AND now.seniority IS NOT DISTINCT FROM before.seniority
    GROUP BY now.country, now.month_start, now.job, now.seniority, now.facts
)
SELECT country, month_start, sum(facts)::BIGINT AS job_count,
    count(on_month) AS month_matches, median(on_month) AS month_ratio,
    count(on_year) AS year_matches, median(on_year) AS year_ratio
FROM ratios
GROUP BY ALL
