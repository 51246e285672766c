-- The first and last run date of every posting that has an id and a country.
SELECT id, lower(_country) AS country, min(run_date) AS first_run, max(run_date) AS last_run
FROM raw_postings
WHERE id <> '' AND _country IS NOT NULL
GROUP BY 1, 2
