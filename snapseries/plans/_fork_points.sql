-- One point per fork: (repo, time, value) numbered by created_at, then fork_id.
WITH forks AS (
    SELECT repo, fork_id, min(created_at) AS created_at FROM fork_events GROUP BY repo, fork_id
)
SELECT repo, created_at AS time,
       row_number() OVER (PARTITION BY repo ORDER BY created_at, fork_id) AS value
FROM forks
