-- The wide listing with lower-cased countries, and each posting's factor to US dollars.
SELECT * REPLACE (lower(country) AS country),
    CASE lower(country)
        WHEN 'br' THEN 0.20 WHEN 'gb' THEN 1.27 WHEN 'at' THEN 1.09 ELSE 1
    END::DOUBLE AS rate
FROM ${star_join}
