-- True daily traffic: good fragment rows (null cells as 0) merged with the
-- stored aggregate by per-column maximum.  A snapshot holding any day after
-- its snapshot time is left out whole.
WITH bad AS (
    SELECT repo, snapshot_time
    FROM traffic_fragments
    GROUP BY repo, snapshot_time
    HAVING max(time) > snapshot_time
),
good AS (
    SELECT f.repo, f.time,
           coalesce(f.clones_total, 0) AS clones_total,
           coalesce(f.clones_unique, 0) AS clones_unique,
           coalesce(f.views_total, 0) AS views_total,
           coalesce(f.views_unique, 0) AS views_unique
    FROM traffic_fragments f
    ANTI JOIN bad b ON f.repo = b.repo AND f.snapshot_time = b.snapshot_time
),
rows_all AS (
    SELECT * FROM good
    UNION ALL
    SELECT repo, time, clones_total, clones_unique, views_total, views_unique FROM prior_traffic
)
SELECT repo, time,
       max(clones_total) AS clones_total,
       max(clones_unique) AS clones_unique,
       max(views_total) AS views_total,
       max(views_unique) AS views_unique
FROM rows_all
GROUP BY repo, time
