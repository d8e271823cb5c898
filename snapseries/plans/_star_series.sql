-- The spliced star series before grouping: (repo, time, value).
WITH stars AS (
    SELECT DISTINCT repo, user_id, starred_at FROM star_events
),
numbered AS (
    SELECT repo, starred_at AS time,
           row_number() OVER (PARTITION BY repo ORDER BY starred_at, user_id) AS value
    FROM stars
),
raw AS (
    SELECT repo, time, value FROM numbered WHERE value <= 40000
),
stored AS (
    SELECT DISTINCT repo, time, stars_cumulative AS value FROM stored_star_daily
    WHERE repo NOT IN (SELECT DISTINCT repo FROM star_events)
),
base AS (
    SELECT * FROM raw UNION ALL SELECT * FROM stored
),
cutoff AS (
    SELECT repo, max(time) AS cutoff FROM base GROUP BY repo
),
samples AS (
    SELECT DISTINCT repo, to_timestamp(epoch_us(sampled_at) // 1000000) AS time, stargazers_count AS value
    FROM star_samples
),
later AS (
    SELECT s.repo, s.time, s.value
    FROM samples s LEFT JOIN cutoff c USING (repo)
    WHERE c.cutoff IS NULL OR s.time > c.cutoff
)
SELECT * FROM base UNION ALL SELECT * FROM later
