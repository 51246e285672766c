WITH rechecked AS (
    SELECT DISTINCT seq, id, country, title, ingested_at, reason AS old_reason,
        CASE
            WHEN reason <> 'invalid_country' OR (country IN ('de', 'fr')) IS NOT TRUE THEN reason
            WHEN salary_min < 0 OR salary_max < 0 THEN 'negative_salary'
        END AS new_reason
    FROM ${screened_postings}
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, country, new_reason ORDER BY ingested_at DESC NULLS LAST, seq DESC
    ) AS place
    FROM rechecked
)
SELECT seq, id, country, title, old_reason, new_reason,
    CASE WHEN new_reason IS NOT NULL THEN 'rejected' WHEN place = 1 THEN 'promoted'
        ELSE 'superseded' END AS outcome
FROM ranked WHERE old_reason IS NOT NULL
