WITH shares AS (
    SELECT country, city, company, count(*) AS postings,
        count(*) / sum(count(*)) OVER (PARTITION BY country, city) AS share
    FROM ${market_postings}
    WHERE company IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
    GROUP BY country, city, company
)
SELECT country, city, sum(postings)::BIGINT AS job_count, count(*) AS companies,
    sum(share * share) AS concentration,
    first(company ORDER BY postings DESC, company) AS top_company, max(share) AS top_share
FROM shares GROUP BY ALL
