SELECT count(*) AS raw_count, count(*) - count(reason) AS accepted, accepted >= 1 AS passed
FROM ${screened_postings}
