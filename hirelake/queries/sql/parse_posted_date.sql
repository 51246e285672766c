SELECT seq, raw.posted_date AS posted_text, typed.posted_date
FROM (SELECT DISTINCT * FROM raw_postings) raw JOIN ${screened_postings} typed USING (seq)
