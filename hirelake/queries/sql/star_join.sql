SELECT fact.id AS job_id, title, name AS company, city, country, seniority, is_remote,
    salary_min, salary_max, date AS posted_date
FROM fact_job_postings fact
LEFT JOIN dim_company ON dim_company.id = company_id
LEFT JOIN dim_location ON dim_location.id = location_id
LEFT JOIN dim_date ON dim_date.id = date_id
