-- Items of good views and clones bodies: (repo, snapshot_time, kind, time, count, uniques).
WITH p AS (
    SELECT repo, snapshot_time, kind, TRY_CAST(body AS JSON) AS j
    FROM api_payloads WHERE kind IN ('views', 'clones')
),
good AS (
    SELECT *, j -> ('$.' || kind) AS items FROM p
    WHERE json_type(j) = 'OBJECT' AND json_type(j -> ('$.' || kind)) = 'ARRAY'
),
u AS (
    SELECT repo, snapshot_time, kind,
           unnest(from_json(items, '[{"timestamp": "VARCHAR", "count": "BIGINT", "uniques": "BIGINT"}]')) AS it
    FROM good
)
SELECT repo, snapshot_time, kind,
       strptime(it.timestamp, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS time,
       it.count AS count, it.uniques AS uniques
FROM u
