SELECT * EXCLUDE (_ingested_at, _source) FROM ${ingest_paged_feed}
