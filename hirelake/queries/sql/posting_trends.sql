SELECT posted_date, count(*) AS job_count
FROM ${market_postings}
WHERE country = 'gb' AND posted_date >= DATE '2026-03-01'
GROUP BY ALL
ORDER BY posted_date
