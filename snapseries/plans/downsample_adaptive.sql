-- Sampled totals (whole seconds, repeats once) thinned above 50 samples per repository.
WITH s AS (
    SELECT DISTINCT repo, to_timestamp(epoch_us(sampled_at) // 1000000) AS time, stargazers_count
    FROM star_samples
),
ext AS (
    SELECT repo, count(*) AS points, max(epoch_us(time)) AS hi_us,
           greatest(1, ((max(epoch_us(time)) - min(epoch_us(time))) // 3600000000) // 100) * 3600000000 AS w
    FROM s GROUP BY repo
),
tagged AS (
    SELECT s.repo, s.time, s.stargazers_count, e.points,
           make_timestamp(e.hi_us - ((e.hi_us - epoch_us(s.time)) // e.w) * e.w) AS label
    FROM s JOIN ext e USING (repo)
)
SELECT repo, time, stargazers_count FROM tagged WHERE points <= 50
UNION ALL
SELECT repo, label AT TIME ZONE 'UTC' AS time, max(stargazers_count) AS stargazers_count
FROM tagged WHERE points > 50 GROUP BY repo, label
