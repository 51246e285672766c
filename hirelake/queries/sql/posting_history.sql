WITH sightings AS (
    SELECT id, country, ingested_at,
        struct_pack(title, company, location, salary_min, salary_max) AS content
    FROM ${incremental_curate}
    WHERE id <> '' AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, country, ingested_at ORDER BY seq DESC) = 1
), marked AS (
    SELECT *, content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY id, country ORDER BY ingested_at) AS changed
    FROM sightings
), numbered AS (
    SELECT *,
        count(*) FILTER (changed) OVER (PARTITION BY id, country ORDER BY ingested_at) AS version_no
    FROM marked
), versions AS (
    SELECT id, country, version_no, content, min(ingested_at) AS valid_from, count(*) AS sightings
    FROM numbered GROUP BY ALL
)
SELECT id, country, version_no, content.*, valid_from,
    lead(valid_from) OVER (PARTITION BY id, country ORDER BY version_no) AS valid_to, sightings
FROM versions
