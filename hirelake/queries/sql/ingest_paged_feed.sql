SELECT run_date, crawl_id, country AS _country, page, item,
    coalesce(record ->> '$.id', '') AS id,
    coalesce(record ->> '$.title', '') AS title,
    coalesce(record ->> '$.company.name', '') AS company,
    coalesce(record ->> '$.location.name', '') AS location,
    record ->> '$.salary_min' AS salary_min,
    record ->> '$.salary_max' AS salary_max,
    coalesce(record ->> '$.description', '') AS description,
    coalesce(record ->> '$.url', '') AS url,
    coalesce(record ->> '$.created', '') AS posted_date,
    fetched_at AS _ingested_at,
    'paged' AS _source
FROM ${paged_objects}
