-- Per-repository ingest figures of the fragment table.
WITH per_snapshot AS (
    SELECT repo, snapshot_time, count(*) AS rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM traffic_fragments
    GROUP BY repo, snapshot_time
),
snaps AS (
    SELECT repo,
           count(*) AS snapshots,
           CAST(sum(rows) AS BIGINT) AS rows_in,
           max(snapshot_time) AS newest_snapshot,
           max(last_landed) AS last_landed,
           count(*) FILTER (WHERE epoch_us(first_landed) - epoch_us(snapshot_time) > 86400000000) AS late_snapshots
    FROM per_snapshot
    GROUP BY repo
),
days AS (
    SELECT repo, count(DISTINCT time) AS days_out FROM traffic_fragments GROUP BY repo
)
SELECT s.repo, s.snapshots, s.rows_in, s.newest_snapshot, s.last_landed, coalesce(d.days_out, 0) AS days_out, s.late_snapshots
FROM snaps s LEFT JOIN days d USING (repo)
