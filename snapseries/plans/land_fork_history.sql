-- Running fork count of each repository's latest listing.
SELECT repo, item_id AS fork_id, time,
       row_number() OVER (PARTITION BY repo ORDER BY time, page, position) AS forks_cumulative
FROM {_event_pages} WHERE kind = 'forks'
