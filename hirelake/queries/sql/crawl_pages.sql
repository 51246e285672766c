-- Pages 1 to 4 of every crawl, with what is wrong with each and whether it is kept.
WITH latest AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM paged_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_date, crawl_id, country, page ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), expected AS (
    SELECT DISTINCT run_date, crawl_id, country, unnest([1, 2, 3, 4]) AS page FROM paged_responses
), judged AS (
    SELECT run_date, crawl_id, country, page, fetched_at,
        json_extract(document, '$.results[*]') AS results,
        CASE
            WHEN response_id IS NULL THEN 'missing'
            WHEN status IS NULL THEN 'transport'
            WHEN status >= 400 THEN 'http'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
            WHEN coalesce(json_array_length(document, '$.results'), 0) = 0 THEN 'empty'
        END AS problem
    FROM expected LEFT JOIN latest USING (run_date, crawl_id, country, page)
)
SELECT *, count(problem) OVER (PARTITION BY run_date, crawl_id, country ORDER BY page) = 0 AS kept
FROM judged
