-- Daily values raised by snapshots that first landed over 24 hours late.
WITH late AS (
    SELECT repo, snapshot_time
    FROM traffic_fragments
    GROUP BY repo, snapshot_time
    HAVING epoch_us(min(landed_at)) - epoch_us(snapshot_time) > 86400000000
),
bad AS (
    SELECT repo, snapshot_time FROM traffic_fragments
    GROUP BY repo, snapshot_time HAVING max(time) > snapshot_time
),
on_time AS (
    SELECT f.* FROM traffic_fragments f
    ANTI JOIN late l ON f.repo = l.repo AND f.snapshot_time = l.snapshot_time
    ANTI JOIN bad b ON f.repo = b.repo AND f.snapshot_time = b.snapshot_time
),
without_rows AS (
    SELECT repo, time, coalesce(clones_total, 0) AS clones_total, coalesce(clones_unique, 0) AS clones_unique,
           coalesce(views_total, 0) AS views_total, coalesce(views_unique, 0) AS views_unique
    FROM on_time
    UNION ALL
    SELECT repo, time, clones_total, clones_unique, views_total, views_unique FROM prior_traffic
),
without_late AS (
    SELECT repo, time, max(clones_total) AS clones_total, max(clones_unique) AS clones_unique,
           max(views_total) AS views_total, max(views_unique) AS views_unique
    FROM without_rows GROUP BY repo, time
),
w_long AS (
    UNPIVOT {traffic_history} ON clones_total, clones_unique, views_total, views_unique INTO NAME metric VALUE with_late
),
wo_long AS (
    UNPIVOT without_late ON clones_total, clones_unique, views_total, views_unique INTO NAME metric VALUE without_late
)
SELECT w.repo, w.time, w.metric, o.without_late, w.with_late
FROM w_long w LEFT JOIN wo_long o ON w.repo = o.repo AND w.time = o.time AND w.metric = o.metric
WHERE o.without_late IS NULL OR o.without_late <> w.with_late
