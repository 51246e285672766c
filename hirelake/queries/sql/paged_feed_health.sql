WITH attempts AS (
    SELECT run_date, crawl_id, country, count(DISTINCT response_id) AS attempts
    FROM paged_responses GROUP BY ALL
), pages AS (
    SELECT *, len(list_filter(results, lambda r: json_type(r) = 'OBJECT')) AS objects
    FROM ${crawl_pages}
)
SELECT run_date, crawl_id, country,
    coalesce(arg_min(problem, page), 'page_cap') AS stop_reason,
    count(*) FILTER (kept) AS pages_kept,
    count(*) FILTER (problem IS NULL AND NOT kept) AS pages_lost,
    coalesce(sum(objects) FILTER (kept), 0)::BIGINT AS records,
    attempts
FROM pages JOIN attempts USING (run_date, crawl_id, country)
GROUP BY ALL
