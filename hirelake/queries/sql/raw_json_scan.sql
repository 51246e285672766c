WITH listed AS (
    SELECT file_path,
        CASE
            WHEN NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
            WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        END AS records
    FROM raw_files
    WHERE ends_with(file_path, '.json') AND regexp_matches(body, '\S')
), judged AS (
    SELECT *,
        len(list_filter(records, lambda r: json_type(r) IS DISTINCT FROM 'OBJECT'))
            IS DISTINCT FROM 0 AS corrupt
    FROM listed
), found AS (
    SELECT file_path, corrupt, unnest(if(corrupt, [NULL::JSON], records)) AS record FROM judged
)
SELECT file_path, corrupt,
    record ->> '$.id' AS id,
    record ->> '$.title' AS title,
    record ->> '$.position' AS position,
    record ->> '$.company' AS company,
    record ->> '$.location' AS location,
    record ->> '$.country' AS country,
    record ->> '$.salary_min' AS salary_min,
    record ->> '$.salary_max' AS salary_max,
    record ->> '$.description' AS description,
    CASE WHEN json_type(record, '$.tags') = 'ARRAY' THEN record ->> '$.tags[*]' END AS tags,
    record ->> '$.url' AS url,
    record ->> '$.posted_date' AS posted_date,
    record ->> '$._ingested_at' AS _ingested_at,
    record ->> '$._country' AS _country,
    record ->> '$._source' AS _source
FROM found
