SELECT runs.run_date,
    count(*) FILTER (history.run_date = runs.run_date) AS landed,
    count(*) AS raw_count,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(reason) AS quarantined,
    count(DISTINCT (id, country)) FILTER (reason IS NULL) AS valid,
    valid >= 1 AS passed
FROM (SELECT DISTINCT run_date FROM raw_postings) runs
JOIN ${screened_postings} history ON history.run_date <= runs.run_date
GROUP BY runs.run_date
