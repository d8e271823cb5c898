-- Daily fork growth: the running fork count at the end of each day with forks.
WITH forks AS (
    SELECT repo, fork_id, min(created_at) AS created_at FROM fork_events GROUP BY repo, fork_id
),
numbered AS (
    SELECT repo, created_at, row_number() OVER (PARTITION BY repo ORDER BY created_at, fork_id) AS n
    FROM forks
)
SELECT repo, to_timestamp((epoch_us(created_at) // 86400000000) * 86400) AS time, max(n) AS forks_cumulative
FROM numbered
GROUP BY ALL
