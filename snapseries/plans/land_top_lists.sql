-- Top-list rows from landed referrer and path bodies; title dropped.
WITH p AS (
    SELECT repo, snapshot_time, kind, TRY_CAST(body AS JSON) AS j
    FROM api_payloads WHERE kind IN ('referrers', 'paths')
),
good AS (
    SELECT * FROM p WHERE json_type(j) = 'ARRAY'
),
r AS (
    SELECT repo, snapshot_time, unnest(from_json(j, '[{"referrer": "VARCHAR", "count": "BIGINT", "uniques": "BIGINT"}]')) AS it
    FROM good WHERE kind = 'referrers'
),
q AS (
    SELECT repo, snapshot_time, unnest(from_json(j, '[{"path": "VARCHAR", "count": "BIGINT", "uniques": "BIGINT"}]')) AS it
    FROM good WHERE kind = 'paths'
)
SELECT repo, 'referrer' AS entity_type, snapshot_time, it.referrer AS entity, it.count AS views_total, it.uniques AS views_unique FROM r
UNION ALL
SELECT repo, 'path', snapshot_time, it.path, it.count, it.uniques FROM q
