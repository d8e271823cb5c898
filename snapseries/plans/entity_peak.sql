-- All-time peak of trailing unique views per entity and the days it appears.
SELECT repo, entity_type, entity,
       max(views_unique) AS peak,
       count(DISTINCT epoch_us(snapshot_time) // 86400000000) AS days
FROM top_snapshots
GROUP BY repo, entity_type, entity
