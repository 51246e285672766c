SELECT snapshot_date, country,
    count(*) AS postings,
    count(*) FILTER (seniority = 'senior') AS senior_postings,
    count(salary_min) AS salaried,
    count(*) FILTER (run_date = snapshot_date) AS landed_that_day,
    max(ingested_at) AS newest_ingested_at
FROM ${dated_snapshots}
WHERE snapshot_date >= DATE '2026-03-25'
GROUP BY ALL
