-- Traffic, stars and forks per repository and day; star totals are carried forward.
WITH traffic AS (
    SELECT repo, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, max(clones_total) AS clones_total,
           max(clones_unique) AS clones_unique, max(views_total) AS views_total, max(views_unique) AS views_unique
    FROM {traffic_history} GROUP BY ALL
),
given AS (
    SELECT repo, starred_at AS time, row_number() OVER (PARTITION BY repo ORDER BY starred_at, user_id) AS value
    FROM (SELECT DISTINCT repo, user_id, starred_at FROM star_events)
),
base AS (
    SELECT * FROM given
    UNION ALL
    SELECT repo, time, stars_cumulative FROM stored_star_daily WHERE repo NOT IN (SELECT repo FROM star_events)
),
ends AS (SELECT repo, max(time) AS last FROM base GROUP BY repo),
points AS (
    SELECT * FROM base
    UNION ALL
    SELECT repo, time, value FROM (
        SELECT repo, to_timestamp(epoch_us(sampled_at) // 1000000) AS time, stargazers_count AS value FROM star_samples
    ) LEFT JOIN ends USING (repo) WHERE last IS NULL OR time > last
),
stars AS (SELECT repo, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, max(value) AS stars FROM points GROUP BY ALL),
forks AS (
    SELECT repo, CAST(created AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT repo, fork_id, min(created_at) AS created FROM fork_events GROUP BY ALL)
),
days AS (
    SELECT repo, day FROM traffic UNION SELECT repo, day FROM stars UNION SELECT repo, day FROM forks
)
SELECT d.repo, CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC' AS time, clones_total, clones_unique, views_total, views_unique, stars,
       (SELECT count(*) FROM forks f WHERE f.repo = d.repo AND f.day <= d.day) AS forks
FROM days d ASOF LEFT JOIN stars s ON d.repo = s.repo AND d.day >= s.day
LEFT JOIN traffic t ON d.repo = t.repo AND d.day = t.day
