SELECT id, country, seq, ingested_at, raw_title AS title, company, url,
    count(*) OVER (PARTITION BY id, country) AS versions
FROM (SELECT DISTINCT * FROM ${screened_postings})
JOIN (SELECT DISTINCT seq, title AS raw_title FROM raw_postings) USING (seq)
QUALIFY row_number() OVER (
    PARTITION BY id, country ORDER BY ingested_at DESC NULLS LAST, seq DESC
) = 1
