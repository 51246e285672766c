WITH feeds AS (
    SELECT DISTINCT response_id, json_extract(body, '$[*]') AS elements
    FROM board_responses WHERE format = 'json' AND status < 400 AND json_valid(body)
), elements AS (
    SELECT response_id, (generate_subscripts(elements, 1) - 1)::INT AS item,
        unnest(elements) AS record
    FROM feeds
)
SELECT response_id, item,
    coalesce(record ->> '$.id', '') AS id,
    coalesce(nullif(record ->> '$.title', ''), record ->> '$.position', '') AS title,
    coalesce(record ->> '$.company', '') AS company,
    record ->> '$.salary_min' AS salary_min,
    record ->> '$.salary_max' AS salary_max,
    coalesce(record ->> '$.description', '') AS description,
    record ->> '$.tags[*]' AS tags,
    coalesce(record ->> '$.url', '') AS url,
    coalesce(record ->> '$.date', '') AS posted_date
FROM elements
WHERE list_contains(json_keys(record), 'id')
