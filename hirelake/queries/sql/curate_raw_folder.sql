WITH judged AS (
    SELECT id, lower(_country) AS feed_country,
        CASE
            WHEN corrupt THEN 'corrupt_record'
            WHEN length(trim(coalesce(nullif(title, ''), position, ''), ' ')) <= 2
                THEN 'missing_title'
            WHEN (feed_country IN ('br', 'us', 'gb', 'at', 'remote')) IS NOT TRUE
                THEN 'invalid_country'
            WHEN try_cast(salary_min AS DOUBLE) < 0 OR try_cast(salary_max AS DOUBLE) < 0
                THEN 'negative_salary'
        END AS reason
    FROM ${raw_json_scan}
)
SELECT DATE '2026-03-31' AS run_date,
    count(*) AS raw_count,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(DISTINCT (id, feed_country)) FILTER (reason IS NULL) AS valid,
    count(reason) AS quarantined,
    count(*) FILTER (reason = 'corrupt_record') AS corrupt_record,
    count(*) FILTER (reason = 'missing_title') AS missing_title,
    count(*) FILTER (reason = 'invalid_country') AS invalid_country,
    count(*) FILTER (reason = 'negative_salary') AS negative_salary
FROM judged
