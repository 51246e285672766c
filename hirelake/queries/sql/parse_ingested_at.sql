SELECT seq, _ingested_at, ingested_at
FROM (SELECT DISTINCT * FROM raw_postings) JOIN ${screened_postings} USING (seq)
