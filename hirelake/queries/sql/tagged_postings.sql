-- The trusted postings with their tags cleaned.
SELECT * REPLACE (
    list_distinct(list_transform(coalesce(tags, []), lambda t: nullif(trim(lower(t), ' '), '')))
        AS tags
)
FROM ${curate}
