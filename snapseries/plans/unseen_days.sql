-- Runs of days between a repository's first and last known day that no good snapshot covers and the daily table lacks.
WITH good AS (
    SELECT repo, CAST(snapshot_time AT TIME ZONE 'UTC' AS DATE) AS taken
    FROM traffic_fragments GROUP BY repo, snapshot_time HAVING max(time) <= snapshot_time
),
known AS (
    SELECT DISTINCT repo, taken - CAST(back AS INTEGER) AS day FROM good, range(15) r(back)
    UNION
    SELECT repo, CAST(time AT TIME ZONE 'UTC' AS DATE) FROM {traffic_history}
),
next AS (SELECT repo, day, lead(day) OVER (PARTITION BY repo ORDER BY day) AS after FROM known)
SELECT repo, day + 1 AS first_day, after - 1 AS last_day, after - day - 1 AS days FROM next WHERE after > day + 1
