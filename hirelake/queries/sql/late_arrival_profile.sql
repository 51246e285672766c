WITH lags AS (
    SELECT source, (run_date - make_timestamp(epoch_us(ingested_at))::DATE)::INT AS lag_days,
        count(DISTINCT seq) AS records
    FROM ${screened_postings} GROUP BY ALL
)
SELECT *,
    CASE WHEN lag_days IS NOT NULL
        THEN sum(records) OVER (timed ORDER BY lag_days) / sum(records) OVER timed
    END AS share_within
FROM lags
WINDOW timed AS (PARTITION BY source, lag_days IS NULL)
