-- The objects on the kept pages of the four ingested countries.
SELECT * FROM (
    SELECT run_date, crawl_id, country, page, fetched_at,
        (generate_subscripts(results, 1) - 1)::INT AS item, unnest(results) AS record
    FROM ${crawl_pages}
    WHERE kept AND country IN ('br', 'us', 'gb', 'at')
)
WHERE json_type(record) = 'OBJECT'
