SELECT run_date, crawl_id, _country, page, item,
    replace(make_timestamp(epoch_us(_ingested_at))::VARCHAR, ' ', 'T') || '+00:00' AS _ingested_at,
    _source
FROM ${ingest_paged_feed}
