-- One report row per repository: totals, date ranges, flag and both leader lists.
WITH names AS (
    SELECT full_name AS repo FROM repos WHERE full_name IS NOT NULL
    UNION SELECT repo FROM traffic_fragments
    UNION SELECT repo FROM prior_traffic
    UNION SELECT repo FROM top_snapshots
    UNION SELECT repo FROM star_events
    UNION SELECT repo FROM stored_star_daily
    UNION SELECT repo FROM star_samples
    UNION SELECT repo FROM fork_events
),
daily AS (
    SELECT * FROM {traffic_history}
),
tot AS (
    SELECT repo, CAST(sum(clones_total) AS BIGINT) AS clones_total, CAST(sum(clones_unique) AS BIGINT) AS clones_unique,
           CAST(sum(views_total) AS BIGINT) AS views_total, CAST(sum(views_unique) AS BIGINT) AS views_unique,
           min(time) AS t_first, max(time) AS t_last
    FROM daily GROUP BY repo
),
growth AS (
    SELECT repo, min(time) AS g_first, max(time) AS g_last FROM (
        SELECT repo, time FROM {star_history_thinned}
        UNION ALL
        SELECT repo, time FROM {fork_history_thinned}
    ) GROUP BY repo
),
labels AS (
    SELECT repo,
           max(label) FILTER (WHERE entity_type = 'referrer') AS referrer_label,
           max(label) FILTER (WHERE entity_type = 'path') AS path_label
    FROM {ranked_label} GROUP BY repo
)
SELECT n.repo,
       t.t_first IS NOT NULL AS has_traffic,
       t.clones_total, t.clones_unique, t.views_total, t.views_unique,
       CAST(t.t_first AT TIME ZONE 'UTC' AS DATE) AS traffic_first,
       CAST(t.t_last AT TIME ZONE 'UTC' AS DATE) AS traffic_last,
       CAST(g.g_first AT TIME ZONE 'UTC' AS DATE) AS growth_first,
       CAST(g.g_last AT TIME ZONE 'UTC' AS DATE) AS growth_last,
       g.g_first < t.t_first AS starts_before_traffic,
       l.referrer_label, l.path_label
FROM names n
LEFT JOIN tot t ON t.repo = n.repo
LEFT JOIN growth g ON g.repo = n.repo
LEFT JOIN labels l ON l.repo = n.repo
