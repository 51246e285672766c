WITH observed AS (
    SELECT raw._source AS source, unnest([
        {field: 'id', text: raw.id, lost: false},
        {field: 'title', text: raw.title, lost: false},
        {field: 'company', text: raw.company, lost: false},
        {field: 'location', text: raw.location, lost: false},
        {field: 'salary_min', text: raw.salary_min, lost: typed.salary_min IS NULL},
        {field: 'salary_max', text: raw.salary_max, lost: typed.salary_max IS NULL},
        {field: 'description', text: raw.description, lost: false},
        {field: 'url', text: raw.url, lost: false},
        {field: 'posted_date', text: raw.posted_date, lost: typed.posted_date IS NULL},
        {field: '_ingested_at', text: raw._ingested_at, lost: typed.ingested_at IS NULL}
    ], recursive := true)
    FROM raw_postings raw JOIN (SELECT DISTINCT * FROM ${normalize_postings}) typed USING (seq)
)
SELECT source, field,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS nulls,
    count(*) FILTER (trim(text, ' ') = '') AS blanks,
    count(DISTINCT text) AS distinct_values,
    max(length(text)) AS max_length,
    count(*) FILTER (trim(text, ' ') <> '' AND lost) AS unparsed
FROM observed GROUP BY ALL
