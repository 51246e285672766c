SELECT seq, country, salary_min, salary_max, salary_min_usd, salary_max_usd
FROM ${screened_postings}
