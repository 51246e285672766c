WITH sightings AS (
    SELECT DISTINCT id, country, seq, ingested_at, epoch_us(ingested_at) AS micros
    FROM ${screened_postings}
    WHERE id <> '' AND country IS NOT NULL AND ingested_at IS NOT NULL
), gaps AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY id, country ORDER BY micros) AS gap
    FROM sightings
), spells AS (
    SELECT *,
        count(*) FILTER (gap > 168 * 3600000000) OVER (PARTITION BY id, country ORDER BY micros)
            AS spell
    FROM gaps
)
SELECT id, country, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    count(*) AS sightings
FROM spells GROUP BY id, country, spell
