-- The trusted snapshots of the last day of February and of the last eight days of March.
WITH dated AS (
    SELECT *, unnest(
        list_transform([31, 7, 6, 5, 4, 3, 2, 1, 0], lambda back: DATE '2026-03-31' - back)
    ) AS snapshot_date
    FROM ${screened_postings} WHERE reason IS NULL
)
SELECT * FROM dated
WHERE run_date <= snapshot_date
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, id, country ORDER BY ingested_at DESC NULLS LAST, seq DESC
) = 1
