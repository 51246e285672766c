SELECT seq, id, title, company, location, description, tags, url, source FROM ${screened_postings}
