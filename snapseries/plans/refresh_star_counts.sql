-- Change-only log: the first sample per repo and each whose count differs from the one before.
WITH s AS (
    SELECT DISTINCT repo, sampled_at, stargazers_count FROM star_samples
),
lagged AS (
    SELECT *, lag(stargazers_count) OVER (PARTITION BY repo ORDER BY sampled_at, stargazers_count) AS prev
    FROM s
)
SELECT repo, sampled_at, stargazers_count
FROM lagged
WHERE prev IS NULL OR prev <> stargazers_count
