-- Every raw row normalized, enriched and labelled with its first failure.
WITH matched AS (
    SELECT * EXCLUDE (salary_min, salary_max),
        try_cast(regexp_extract(
            COLUMNS('salary_m..'),
            '(?i)^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|-?infinity)[\s\pZ]*$', 1
        ) AS DOUBLE) AS "\0",
        regexp_extract(
            _ingested_at,
            '^[\s\pZ]*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?'
                || '(Z|[+-]\d\d(?::?\d\d)?)?)?[\s\pZ]*$',
            ['day', 'minute', 'second', 'zone']
        ) AS instant
    FROM raw_postings
), normalized AS (
    SELECT seq, run_date, id, coalesce(nullif(title, ''), position, title) AS title,
        company, location, lower(_country) AS country, salary_min, salary_max,
        description, tags, url,
        CASE
            WHEN regexp_full_match(posted_date, '\d{1,11}')
                THEN DATE '1970-01-01' + (try_cast(posted_date AS BIGINT) // 86400)::INT
            ELSE try_cast(regexp_extract(posted_date, '^\d{4}-\d\d-\d\d') AS DATE)
        END AS posted_date,
        try_cast(
            instant.day || ' ' || coalesce(nullif(instant.minute, ''), '00:00')
                || coalesce(nullif(instant.second, ''), ':00')
                || coalesce(nullif(instant.zone, ''), 'Z')
            AS TIMESTAMPTZ
        ) AS ingested_at,
        _source AS source
    FROM matched
), priced AS (
    SELECT *,
        CASE country WHEN 'br' THEN 0.20 WHEN 'gb' THEN 1.27 WHEN 'at' THEN 1.09 ELSE 1 END AS rate
    FROM normalized
)
SELECT * EXCLUDE (rate),
    CASE
        WHEN regexp_matches(title, '(?i)mid[^\r\n]level|pleno|middle') THEN 'mid'
        WHEN regexp_matches(title, '(?i)junior|jr|entry[^\r\n]level|associate|trainee|intern')
            THEN 'junior'
        WHEN regexp_matches(title, '(?i)senior|sr|lead|principal|staff') THEN 'senior'
        ELSE 'mid'
    END AS seniority,
    (country = 'remote' OR regexp_matches(lower(location), 'remote|anywhere|worldwide')) IS TRUE
        AS is_remote,
    salary_min * rate::DOUBLE AS salary_min_usd,
    salary_max * rate::DOUBLE AS salary_max_usd,
    CASE
        WHEN title IS NULL OR length(trim(title, ' ')) <= 2 THEN 'missing_title'
        WHEN (country IN ('br', 'us', 'gb', 'at', 'remote')) IS NOT TRUE THEN 'invalid_country'
        WHEN salary_min < 0 OR salary_max < 0 THEN 'negative_salary'
    END AS reason
FROM priced
