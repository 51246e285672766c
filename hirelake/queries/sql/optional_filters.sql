SELECT * FROM ${star_join} WHERE lower(country) = 'gb' AND salary_min >= 0 AND NOT is_remote
