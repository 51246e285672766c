SELECT string_split(file_path, '/')[-2] AS feed,
    try_cast(regexp_extract(string_split(file_path, '/')[-1], '^\d{4}-\d\d-\d\d') AS DATE)
        AS run_date,
    count(*) AS records,
    count(DISTINCT file_path) AS source_files,
    count(*) FILTER (id IS NULL) AS null_ids,
    count(*) FILTER (id = '') AS empty_ids,
    coalesce(sum(len(tags)), 0)::BIGINT AS tag_count,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM ${raw_json_scan}
WHERE NOT corrupt
GROUP BY ALL
