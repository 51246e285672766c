SELECT * EXCLUDE (run_date, seniority, is_remote, salary_min_usd, salary_max_usd, reason),
    reason AS quarantine_reason, TIMESTAMPTZ '2026-03-31 09:00:00Z' AS quarantined_at
FROM ${screened_postings}
WHERE reason IS NOT NULL
