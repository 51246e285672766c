WITH comparable AS (
    SELECT seq, country, posted_date,
        regexp_replace(trim(lower(company), ' '), ' +', ' ', 'g') AS firm,
        regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS job
    FROM ${curate}
)
SELECT board.seq AS board_seq, count(*) OVER (PARTITION BY board.seq) AS matches,
    paged.seq AS paged_seq, paged.country AS paged_country,
    (paged.posted_date - board.posted_date)::INT AS day_gap
FROM comparable board JOIN comparable paged USING (firm, job)
WHERE board.country = 'remote' AND paged.country <> 'remote' AND firm <> '' AND abs(day_gap) <= 14
QUALIFY row_number() OVER (PARTITION BY board.seq ORDER BY abs(day_gap), paged.seq) = 1
