SELECT id, country, if(id <> '', 'reused_id', 'missing_id') AS cause,
    count(DISTINCT seq) AS records,
    count(DISTINCT nullif(url, '')) AS urls,
    count(DISTINCT nullif(company, '')) AS companies,
    min(run_date) AS first_run,
    max(run_date) AS last_run
FROM ${screened_postings}
GROUP BY id, country
HAVING urls > 1 OR companies > 1
