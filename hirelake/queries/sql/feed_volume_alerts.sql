WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM raw_postings
), counted AS (
    SELECT feed, run_date, count(DISTINCT seq) AS landed
    FROM (SELECT unnest(['br', 'us', 'gb', 'at', 'remote']) AS feed, run_date FROM days)
    LEFT JOIN (SELECT lower(_country) AS feed, run_date, seq FROM raw_postings)
        USING (feed, run_date)
    GROUP BY ALL
), compared AS (
    SELECT *,
        CASE WHEN count(*) OVER week = 7 THEN (median(landed) OVER week)::BIGINT END AS baseline
    FROM counted
    WINDOW week AS (PARTITION BY feed ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE WHEN landed = 0 THEN 'silent' WHEN landed < baseline / 2 THEN 'low'
        WHEN landed > baseline * 2 THEN 'high' ELSE 'ok' END AS alert
FROM compared
