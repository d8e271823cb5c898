-- Top-list rows with each repository's common path prefix removed from paths
-- (an empty rest becomes '/'); referrers unchanged.
WITH mm AS (
    SELECT repo, min(entity) AS lo, max(entity) AS hi
    FROM top_snapshots WHERE entity_type = 'path' GROUP BY repo
),
pre AS (
    SELECT repo,
           substring(lo, 1, coalesce(
               (SELECT min(i) FROM range(1, least(length(lo), length(hi)) + 1) t(i)
                 WHERE substring(lo, i, 1) <> substring(hi, i, 1)) - 1,
               least(length(lo), length(hi)))) AS prefix
    FROM mm
)
SELECT t.repo, t.entity_type, t.snapshot_time,
       CASE WHEN t.entity_type <> 'path' THEN t.entity
            WHEN substring(t.entity, length(p.prefix) + 1) = '' THEN '/'
            ELSE substring(t.entity, length(p.prefix) + 1) END AS entity,
       t.views_total, t.views_unique
FROM top_snapshots t LEFT JOIN pre p ON t.repo = p.repo
