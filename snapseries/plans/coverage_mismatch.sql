-- Days in exactly one of the views and clones lists of a snapshot whose bodies are all good.
WITH p AS (
    SELECT repo, snapshot_time, kind, TRY_CAST(body AS JSON) AS j
    FROM api_payloads WHERE kind IN ('views', 'clones')
),
status AS (
    SELECT repo, snapshot_time,
           count(*) FILTER (WHERE kind = 'views') AS v,
           count(*) FILTER (WHERE kind = 'clones') AS c,
           count(*) FILTER (WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j -> ('$.' || kind)) = 'ARRAY', false)) AS bad
    FROM p GROUP BY repo, snapshot_time
),
days AS (
    SELECT repo, snapshot_time, time,
           max(CASE WHEN kind = 'views' THEN 1 ELSE 0 END) AS in_v,
           max(CASE WHEN kind = 'clones' THEN 1 ELSE 0 END) AS in_c
    FROM {_traffic_items}
    GROUP BY repo, snapshot_time, time
)
SELECT d.repo, d.snapshot_time, d.time, CASE WHEN d.in_c = 1 THEN 'views' ELSE 'clones' END AS missing_from
FROM days d JOIN status s USING (repo, snapshot_time)
WHERE d.in_v <> d.in_c AND s.v > 0 AND s.c > 0 AND s.bad = 0
