SELECT seq, title, country, seniority, is_remote, salary_min_usd, salary_max_usd
FROM ${screened_postings}
