SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, company) AS row_no,
    company, count(*) AS job_count
FROM ${curate}
WHERE company IS NOT NULL
GROUP BY country, company
QUALIFY row_no <= 20
