-- Per repository, snapshot and dataset of the landed responses: how many, bad ones, skipped items, rows written.
WITH p AS (
    SELECT payload_id, repo, snapshot_time, kind, TRY_CAST(body AS JSON) AS j,
           CASE kind WHEN 'views' THEN 'traffic' WHEN 'clones' THEN 'traffic' WHEN 'stargazers' THEN 'stars' ELSE kind END AS dataset
    FROM api_payloads WHERE kind IN ('views', 'clones', 'referrers', 'paths', 'stargazers', 'forks')
),
listed AS (
    SELECT *, CASE WHEN dataset <> 'traffic' THEN j WHEN json_type(j) = 'OBJECT' THEN j -> ('$.' || kind) END AS items FROM p
),
good AS (SELECT *, coalesce(json_type(items) = 'ARRAY', false) AS good FROM listed),
item AS (SELECT repo, snapshot_time, dataset, unnest(json_extract(items, '$[*]')) AS item FROM good WHERE good),
read AS (
    SELECT repo, snapshot_time, dataset,
           CASE dataset WHEN 'referrers' THEN item ->> 'referrer' WHEN 'paths' THEN item ->> 'path' ELSE
               CAST(try_strptime(CASE dataset WHEN 'traffic' THEN item ->> 'timestamp' WHEN 'stars' THEN item ->> 'starred_at'
                                 ELSE item ->> 'created_at' END, '%Y-%m-%dT%H:%M:%SZ') AS VARCHAR) END AS key
    FROM item
),
counted AS (
    SELECT repo, snapshot_time, dataset, count(*) - count(key) AS skipped, count(key) AS usable, count(DISTINCT key) AS days
    FROM read GROUP BY ALL
),
payloads AS (
    SELECT repo, snapshot_time, dataset, count(*) AS payloads, count(*) FILTER (NOT good) AS bad_payloads FROM good GROUP BY ALL
)
SELECT repo, snapshot_time, dataset, payloads, bad_payloads, coalesce(skipped, 0) AS skipped,
       CASE WHEN dataset = 'traffic' THEN coalesce(days, 0) WHEN dataset IN ('stars', 'forks') AND bad_payloads > 0 THEN 0
            ELSE coalesce(usable, 0) END AS rows
FROM payloads LEFT JOIN counted USING (repo, snapshot_time, dataset)
