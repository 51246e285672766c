SELECT country, location, is_remote, count(*) AS row_count FROM ${screened_postings} GROUP BY ALL
