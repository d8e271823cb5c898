-- Each fragment snapshot time in date, stamp, minute and CSV text forms (UTC).
WITH snaps AS (
    SELECT DISTINCT repo, snapshot_time FROM traffic_fragments
)
SELECT repo, snapshot_time,
       strftime(snapshot_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS date_text,
       strftime(snapshot_time AT TIME ZONE 'UTC', '%Y-%m-%d_%H%M%S') AS stamp_text,
       strftime(snapshot_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS minute_text,
       strftime(snapshot_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00' AS csv_text
FROM snaps
