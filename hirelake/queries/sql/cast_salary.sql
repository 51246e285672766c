SELECT seq, raw.salary_min AS salary_min_text, raw.salary_max AS salary_max_text,
    typed.salary_min, typed.salary_max
FROM (SELECT DISTINCT * FROM raw_postings) raw JOIN ${screened_postings} typed USING (seq)
