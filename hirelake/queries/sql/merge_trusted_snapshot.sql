SELECT merged.*,
    CASE WHEN stored.seq IS NULL THEN 'inserted' WHEN stored.seq = merged.seq THEN 'kept'
        ELSE 'updated' END AS action,
    stored.seq AS previous_seq
FROM ${curate} merged
LEFT JOIN (FROM ${dated_snapshots} WHERE snapshot_date = DATE '2026-03-24') stored
    ON stored.id IS NOT DISTINCT FROM merged.id AND stored.country = merged.country
