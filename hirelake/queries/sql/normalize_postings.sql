SELECT seq, id, title, company, location, country, salary_min, salary_max,
    description, tags, url, posted_date, ingested_at, source
FROM ${screened_postings}
