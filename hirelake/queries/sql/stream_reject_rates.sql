SELECT to_timestamp(floor(epoch(ingested_at) / 600) * 600) AS window_start, source,
    count(*) AS row_count, count(reason) AS rejected, count(reason) / count(*) AS reject_rate
FROM ${screened_postings}
WHERE ingested_at IS NOT NULL
GROUP BY ALL
