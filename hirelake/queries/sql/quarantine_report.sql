SELECT run_date, source,
    count(*) AS row_count,
    count(*) FILTER (reason = 'missing_title') AS missing_title,
    count(*) FILTER (reason = 'invalid_country') AS invalid_country,
    count(*) FILTER (reason = 'negative_salary') AS negative_salary,
    count(reason) / count(*) AS reject_rate
FROM ${screened_postings}
GROUP BY ALL
