-- Per repository, the count of each traffic input defect.
WITH repos_seen AS (
    SELECT repo FROM traffic_fragments
    UNION SELECT split_part(path, '/', 1) || '/' || split_part(path, '/', 2) FROM snapshot_files
    UNION SELECT repo FROM api_payloads
),
bad_files AS (
    SELECT split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS repo, count(*) AS n
    FROM {schema_violations} GROUP BY 1
),
future AS (
    SELECT repo, count(*) AS n FROM {future_samples} GROUP BY repo
),
mismatch AS (
    SELECT repo, count(*) AS n FROM {coverage_mismatch} GROUP BY repo
),
payload_shape AS (
    SELECT repo, kind, TRY_CAST(body AS JSON) AS j FROM api_payloads
),
bad_payloads AS (
    SELECT repo, count(*) AS n FROM payload_shape
    WHERE NOT coalesce(CASE WHEN kind IN ('views', 'clones')
                            THEN json_type(j) = 'OBJECT' AND json_type(j -> ('$.' || kind)) = 'ARRAY'
                            ELSE json_type(j) = 'ARRAY' END, false)
    GROUP BY repo
),
repeated AS (
    SELECT repo, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_fragments d WHERE d.repo = t.repo)) AS n
    FROM traffic_fragments t GROUP BY repo
)
SELECT r.repo,
       coalesce(bf.n, 0) AS bad_files,
       coalesce(fu.n, 0) AS future_snapshots,
       coalesce(mm.n, 0) AS mismatched_days,
       coalesce(bp.n, 0) AS bad_payloads,
       coalesce(rp.n, 0) AS repeated_rows
FROM repos_seen r
LEFT JOIN bad_files bf ON bf.repo = r.repo
LEFT JOIN future fu ON fu.repo = r.repo
LEFT JOIN mismatch mm ON mm.repo = r.repo
LEFT JOIN bad_payloads bp ON bp.repo = r.repo
LEFT JOIN repeated rp ON rp.repo = r.repo
WHERE r.repo IS NOT NULL
