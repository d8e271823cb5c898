-- The stored top lists, the parsed snapshot files and the landed responses, duplicates kept.
SELECT repo, entity_type, snapshot_time, entity, views_total, views_unique FROM top_snapshots
UNION ALL
SELECT repo, entity_type, snapshot_time, entity, views_total, views_unique FROM {scan_top_snapshots}
UNION ALL
SELECT repo, entity_type, snapshot_time, entity, views_total, views_unique FROM {land_top_lists}
