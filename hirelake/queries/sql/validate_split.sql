SELECT seq, id, title, country, salary_min, salary_max, reason AS quarantine_reason,
    CASE WHEN reason IS NOT NULL THEN TIMESTAMPTZ '2026-03-31 09:00:00Z' END AS quarantined_at
FROM ${screened_postings}
