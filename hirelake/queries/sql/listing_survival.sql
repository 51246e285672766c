WITH durations AS (
    SELECT country, (last_run - first_run + 1)::INT AS duration_days,
        (sum(count(*)) OVER (PARTITION BY country ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (last_run < DATE '2026-03-24') AS ended,
        count(*) FILTER (last_run >= DATE '2026-03-24') AS censored
    FROM ${listing_spans} GROUP BY country, duration_days
)
SELECT *,
    product(1 - ended / at_risk) OVER (PARTITION BY country ORDER BY duration_days) AS survival
FROM durations
