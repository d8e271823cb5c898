-- Running star count of each repository's latest listing, oldest 40,000 only.
SELECT repo, time, n AS stars_cumulative FROM (
    SELECT repo, time, row_number() OVER (PARTITION BY repo ORDER BY time, page, position) AS n
    FROM {_event_pages} WHERE kind = 'stargazers'
) WHERE n <= 40000
