-- Every entity ever seen with first and last sighting.
SELECT repo, entity_type, entity,
       min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen,
       count(DISTINCT snapshot_time) AS snapshots
FROM top_snapshots
GROUP BY repo, entity_type, entity
