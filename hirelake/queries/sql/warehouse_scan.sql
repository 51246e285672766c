SELECT 'fact_job_postings' AS table_name,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM fact_job_postings
UNION ALL SELECT 'dim_company', count(*), min(id), max(id) FROM dim_company
UNION ALL SELECT 'dim_location', count(*), min(id), max(id) FROM dim_location
UNION ALL SELECT 'dim_date', count(*), min(id), max(id) FROM dim_date
