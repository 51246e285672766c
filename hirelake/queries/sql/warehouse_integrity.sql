WITH members AS (
    SELECT 'company' AS dimension, id, [name] AS natural_key FROM dim_company
    UNION ALL SELECT 'location', id, [city, country] FROM dim_location
    UNION ALL SELECT 'date', id, [date::VARCHAR] FROM dim_date
), named AS (
    SELECT unnest(['company', 'location', 'date']) AS dimension,
        unnest([company_id, location_id, date_id]) AS id
    FROM fact_job_postings
), cases AS (
    SELECT dimension, id,
        CASE WHEN id IS NULL THEN 'null' WHEN natural_key IS NULL THEN 'orphan' ELSE 'matched' END
            AS kind
    FROM named LEFT JOIN members USING (dimension, id)
    UNION ALL BY NAME SELECT dimension, natural_key FROM members
    UNION ALL BY NAME SELECT dimension, 'unused' AS kind
        FROM members ANTI JOIN named USING (dimension, id)
    UNION ALL BY NAME SELECT unnest(['company', 'location', 'date']) AS dimension
)
SELECT dimension,
    count(*) FILTER (kind = 'null') AS null_keys,
    count(*) FILTER (kind = 'orphan') AS orphan_facts,
    count(*) FILTER (kind = 'matched') AS matched_facts,
    count(DISTINCT id) FILTER (kind = 'orphan') AS orphan_keys,
    count(natural_key) AS dimension_rows,
    count(*) FILTER (kind = 'unused') AS unused_rows,
    count(natural_key) - count(DISTINCT natural_key) AS duplicate_rows
FROM cases GROUP BY ALL
