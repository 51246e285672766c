SELECT country, posted_date, count(*) AS job_count
FROM ${curate}
WHERE posted_date >= DATE '2025-03-31'
GROUP BY ALL
