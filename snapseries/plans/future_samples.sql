-- Snapshots whose newest day is strictly after the snapshot time.
SELECT repo, snapshot_time, max(time) AS max_time, count(*) AS rows
FROM traffic_fragments
GROUP BY repo, snapshot_time
HAVING max(time) > snapshot_time
