SELECT DATE '2026-03-31' AS snapshot_date, country, count(*) AS row_count,
    max(ingested_at) AS newest_ingested_at
FROM ${curate}
GROUP BY country
