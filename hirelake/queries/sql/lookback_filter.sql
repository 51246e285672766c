SELECT * FROM ${star_join} WHERE posted_date >= DATE '2026-03-01'
