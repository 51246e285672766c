WITH latest AS (
    SELECT * FROM board_responses
    QUALIFY row_number() OVER (
        PARTITION BY run_date, crawl_id, format ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), runs AS (
    SELECT run_date, crawl_id, count(DISTINCT response_id) AS attempts
    FROM board_responses GROUP BY ALL
), judged AS (
    SELECT run_date, crawl_id, attempts, feed.response_id AS feed_id,
        CASE WHEN page.status < 400 THEN page.response_id END AS page_id,
        CASE
            WHEN feed.response_id IS NULL THEN 'missing'
            WHEN feed.status IS NULL THEN 'transport'
            WHEN feed.status >= 400 THEN 'http'
            WHEN json_valid(feed.body) IS NOT TRUE THEN 'unparseable'
            WHEN json_type(feed.body) NOT IN ('ARRAY', 'OBJECT') THEN 'unparseable'
        END AS json_problem
    FROM runs
    LEFT JOIN (FROM latest WHERE format = 'json') feed USING (run_date, crawl_id)
    LEFT JOIN (FROM latest WHERE format = 'html') page USING (run_date, crawl_id)
)
SELECT run_date, crawl_id,
    CASE WHEN json_problem IS NULL THEN 'api' WHEN page_id IS NULL THEN 'failed' ELSE 'html' END
        AS route,
    json_problem,
    if(json_problem IS NULL, feed_id, page_id) AS response_id,
    attempts
FROM judged
