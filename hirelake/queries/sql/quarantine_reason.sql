SELECT * EXCLUDE (id) FROM ${validate_split} WHERE quarantine_reason IS NOT NULL
