WITH bounds AS (
    SELECT _source AS source,
        unnest([raw.salary_min, raw.salary_max]) AS text,
        unnest([typed.salary_min, typed.salary_max]) AS number
    FROM (SELECT DISTINCT * FROM raw_postings) raw JOIN ${screened_postings} typed USING (seq)
), lost AS (
    SELECT source, text, count(*) AS occurrences,
        regexp_extract(
            text,
            '^ *(?:R[$]|[$€£])? ?([1-9]\d{0,2}(?:[,. ]\d{3})+|\d+)(?:[.,](\d\d?))?'
                || ' ?([kK]?) ?(?:R[$]|[$€£])? *$',
            ['digits', 'fraction', 'thousands']
        ) AS parts
    FROM bounds WHERE trim(text, ' ') <> '' AND number IS NULL
    GROUP BY source, text
)
SELECT source, text, occurrences,
    try_cast(translate(parts.digits, ',. ', '') || '.' || parts.fraction AS DOUBLE)
        * if(parts.thousands = '', 1, 1000) AS amount
FROM lost
