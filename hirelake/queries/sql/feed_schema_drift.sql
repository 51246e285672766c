WITH pages AS (
    SELECT DISTINCT * FROM paged_responses WHERE status < 400 AND json_valid(body)
), records AS (
    SELECT * FROM (SELECT run_date, unnest(json_extract(body, '$.results[*]')) AS record FROM pages)
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT run_date, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM records
)
SELECT field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM records) AS share,
    min(run_date) AS first_seen,
    max(run_date) AS last_seen
FROM fields GROUP BY 1, 2
