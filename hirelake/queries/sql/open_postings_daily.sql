SELECT country, open_date, count(*) AS open_count,
    count(*) FILTER (first_run = open_date) AS first_seen,
    count(*) FILTER (last_run = open_date) AS last_seen
FROM (
    SELECT *, unnest(generate_series(first_run, last_run, INTERVAL 1 DAY))::DATE AS open_date
    FROM ${listing_spans}
)
GROUP BY ALL
