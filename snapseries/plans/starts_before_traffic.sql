-- Whether thinned star or fork history starts strictly before daily traffic.
WITH g AS (
    SELECT repo, min(time) AS growth_start FROM (
        SELECT repo, time FROM {star_history_thinned}
        UNION ALL
        SELECT repo, time FROM {fork_history_thinned}
    ) GROUP BY repo
),
t AS (
    SELECT repo, min(time) AS traffic_start FROM {traffic_history} GROUP BY repo
)
SELECT coalesce(g.repo, t.repo) AS repo, g.growth_start, t.traffic_start,
       g.growth_start < t.traffic_start AS flag
FROM g FULL OUTER JOIN t ON g.repo = t.repo
