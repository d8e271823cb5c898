-- Items of each repository's latest stargazer and fork listing, when all its pages are good.
WITH p AS (
    SELECT repo, kind, snapshot_time, page, TRY_CAST(body AS JSON) AS j
    FROM api_payloads WHERE kind IN ('stargazers', 'forks')
),
latest AS (
    SELECT * FROM p
    WHERE (repo, kind, snapshot_time) IN (SELECT repo, kind, max(snapshot_time) FROM p GROUP BY repo, kind)
),
good AS (
    SELECT * FROM latest
    WHERE (repo, kind) NOT IN (SELECT repo, kind FROM latest WHERE coalesce(json_type(j), 'NULL') <> 'ARRAY')
),
s AS (
    SELECT repo, kind, page,
           unnest(from_json(j, '[{"starred_at": "VARCHAR", "created_at": "VARCHAR", "id": "BIGINT", "user": {"id": "BIGINT"}}]')) AS it,
           generate_subscripts(from_json(j, '["JSON"]'), 1) - 1 AS position
    FROM good
)
SELECT repo, kind, page, position,
       CASE WHEN kind = 'stargazers' THEN strptime(it.starred_at, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC'
            ELSE strptime(it.created_at, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS time,
       CASE WHEN kind = 'stargazers' THEN it.user.id ELSE it.id END AS item_id
FROM s
