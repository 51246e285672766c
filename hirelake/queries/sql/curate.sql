SELECT * FROM ${incremental_curate}
QUALIFY row_number() OVER (
    PARTITION BY id, country ORDER BY ingested_at DESC NULLS LAST, seq DESC
) = 1
