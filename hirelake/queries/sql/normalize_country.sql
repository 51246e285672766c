SELECT seq, country AS payload_country, _country, lower(_country) AS country FROM raw_postings
