SELECT * EXCLUDE (run_date, reason) FROM ${screened_postings} WHERE reason IS NULL
