-- All observations of the referrer named Searchly, exact match, repeats kept.
SELECT repo, snapshot_time AS time, views_total, views_unique
FROM top_snapshots
WHERE entity_type = 'referrer' AND entity = 'Searchly'
