SELECT row_number() OVER (ORDER BY count(*) DESC, company) AS row_no, company, count(*) AS job_count
FROM ${market_postings}
WHERE country = 'us' AND company IS NOT NULL
GROUP BY company
QUALIFY row_no <= 20
ORDER BY row_no
