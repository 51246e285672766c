WITH outliers AS ${salary_outliers}, tried AS (
    SELECT *, unnest(['hourly', 'monthly', 'tenfold']) AS correction,
        unnest([2080, 12, 0.1]::DOUBLE[]) AS times
    FROM outliers WHERE issue IN ('low', 'high')
)
SELECT job_id, salary_min, salary_max, peer_median, correction,
    salary_min * times AS yearly_min, salary_max * times AS yearly_max
FROM tried
WHERE abs(ln(yearly_min / peer_median)) <= least(ln(3), abs(ln(salary_min / peer_median)) / 2)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY abs(ln(yearly_min / peer_median))) = 1
UNION ALL
SELECT job_id, salary_min, salary_max, peer_median, 'swapped', salary_max, salary_min
FROM outliers WHERE issue = 'swapped'
