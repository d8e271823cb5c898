-- The manifest of a first compaction: every good snapshot with its extent.
SELECT repo, snapshot_time, count(*) AS rows, count(DISTINCT time) AS days, max(time) AS max_time
FROM traffic_fragments
GROUP BY repo, snapshot_time
HAVING max(time) <= snapshot_time
