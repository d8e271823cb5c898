-- Every repository string used anywhere, validated and split into owner and name.
WITH names AS (
    SELECT full_name AS repo FROM repos
    UNION SELECT repo FROM traffic_fragments
    UNION SELECT repo FROM prior_traffic
    UNION SELECT repo FROM top_snapshots
    UNION SELECT repo FROM star_events
    UNION SELECT repo FROM fork_events
    UNION SELECT repo FROM star_samples
    UNION SELECT repo FROM stored_star_daily
    UNION SELECT repo FROM api_payloads
),
v AS (
    SELECT repo, regexp_full_match(repo, '[^/\s]+/[^/\s]+') AS valid FROM names WHERE repo IS NOT NULL
)
SELECT repo, valid,
       CASE WHEN valid THEN split_part(repo, '/', 1) END AS owner,
       CASE WHEN valid THEN split_part(repo, '/', 2) END AS name,
       repo IN (SELECT full_name FROM repos WHERE full_name IS NOT NULL) AS in_catalog
FROM v
