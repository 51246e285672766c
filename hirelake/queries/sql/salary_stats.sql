-- Means are taken in whole billionths, because DuckDB divides decimals as doubles.
WITH exact AS (
    SELECT country, seniority,
        (try_cast(salary_min::VARCHAR AS DECIMAL(27, 9)) * 1000000000)::HUGEINT AS low,
        (try_cast(salary_max::VARCHAR AS DECIMAL(27, 9)) * 1000000000)::HUGEINT AS high
    FROM ${star_join} WHERE salary_min IS NOT NULL
)
SELECT country, seniority,
    (sum(low) // count(low) + sign(sum(low)) * 5000000::BIGINT) // 10000000 / 100 AS avg_min,
    (sum(high) // count(high) + sign(sum(high)) * 5000000::BIGINT) // 10000000 / 100 AS avg_max,
    count(*) AS job_count
FROM exact
GROUP BY ALL
ORDER BY country NULLS LAST, seniority NULLS LAST
