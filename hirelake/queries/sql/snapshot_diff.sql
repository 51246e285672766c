WITH snapshots AS ${dated_snapshots}
SELECT n.id, n.country, if(o.seq IS NULL, 'added', 'changed') AS change_type,
    list_filter([
        CASE WHEN o.company IS DISTINCT FROM n.company THEN 'company' END,
        CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
        CASE WHEN o.location IS DISTINCT FROM n.location THEN 'location' END,
        CASE WHEN o.posted_date IS DISTINCT FROM n.posted_date THEN 'posted_date' END,
        CASE WHEN o.salary_max IS DISTINCT FROM n.salary_max THEN 'salary_max' END,
        CASE WHEN o.salary_min IS DISTINCT FROM n.salary_min THEN 'salary_min' END,
        CASE WHEN o.tags IS DISTINCT FROM n.tags THEN 'tags' END,
        CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
        CASE WHEN o.url IS DISTINCT FROM n.url THEN 'url' END
    ], lambda field: field IS NOT NULL AND o.seq IS NOT NULL) AS changed_fields,
    o.seq AS old_seq, n.seq AS new_seq
FROM (FROM snapshots WHERE snapshot_date = DATE '2026-03-31') n
LEFT JOIN (FROM snapshots WHERE snapshot_date = DATE '2026-02-28') o
    ON o.id IS NOT DISTINCT FROM n.id AND o.country = n.country
WHERE o.seq IS NULL OR len(changed_fields) > 0
