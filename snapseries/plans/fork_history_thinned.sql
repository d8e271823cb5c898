-- One point per fork up to 80 forks, else maxima of end-anchored bins.
WITH s AS (
    SELECT * FROM {_fork_points}
),
ext AS (
    SELECT repo, count(*) AS points, max(epoch_us(time)) AS hi_us,
           greatest(1, ((max(epoch_us(time)) - min(epoch_us(time))) // 3600000000) // 100) * 3600000000 AS w
    FROM s GROUP BY repo
),
tagged AS (
    SELECT s.repo, s.time, s.value, e.points,
           make_timestamp(e.hi_us - ((e.hi_us - epoch_us(s.time)) // e.w) * e.w) AS label
    FROM s JOIN ext e USING (repo)
)
SELECT repo, time, value AS forks_cumulative FROM tagged WHERE points <= 80
UNION ALL
SELECT repo, label AT TIME ZONE 'UTC' AS time, max(value) AS forks_cumulative
FROM tagged WHERE points > 80 GROUP BY repo, label
