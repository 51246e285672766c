SELECT title, seniority, count(*) AS row_count FROM ${screened_postings} GROUP BY ALL
