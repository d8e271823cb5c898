-- Per entity and UTC day of snapshot_time: both maxima, names compared exactly.
SELECT repo, entity_type, entity,
       to_timestamp((epoch_us(snapshot_time) // 86400000000) * 86400) AS time,
       max(views_total) AS views_total, max(views_unique) AS views_unique
FROM top_snapshots
GROUP BY ALL
