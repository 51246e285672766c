WITH dated AS (
    SELECT country, posted_date AS day FROM ${market_postings}
    WHERE country IS NOT NULL AND posted_date IS NOT NULL
), calendar AS (
    SELECT country, DATE '2025-03-31' + unnest(range(366))::INT AS posted_date
    FROM (SELECT DISTINCT country FROM dated)
)
SELECT calendar.country, posted_date,
    count(*) FILTER (day = posted_date) AS job_count,
    count(*) FILTER (day > posted_date - 7) / 7 AS mean_7d,
    count(*) FILTER (day > posted_date - 7) / nullif(count(*) FILTER (day <= posted_date - 7), 0)
        AS week_ratio
FROM calendar
LEFT JOIN dated ON dated.country = calendar.country AND day BETWEEN posted_date - 13 AND posted_date
GROUP BY ALL
