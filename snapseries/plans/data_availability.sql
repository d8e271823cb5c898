-- Which inputs each repository has; no fragments and no prior aggregate is an error.
WITH names AS (
    SELECT full_name AS repo FROM repos WHERE full_name IS NOT NULL
    UNION SELECT repo FROM traffic_fragments
    UNION SELECT repo FROM prior_traffic
    UNION SELECT repo FROM top_snapshots
    UNION SELECT repo FROM star_events
    UNION SELECT repo FROM stored_star_daily
    UNION SELECT repo FROM star_samples
    UNION SELECT repo FROM fork_events
),
c AS (
    SELECT n.repo,
           n.repo IN (SELECT full_name FROM repos WHERE full_name IS NOT NULL) AS in_catalog,
           (SELECT count(*) FROM traffic_fragments x WHERE x.repo = n.repo) AS fragments,
           (SELECT count(*) FROM prior_traffic x WHERE x.repo = n.repo) AS prior,
           (SELECT count(*) FROM top_snapshots x WHERE x.repo = n.repo AND x.entity_type = 'referrer') AS referrers,
           (SELECT count(*) FROM top_snapshots x WHERE x.repo = n.repo AND x.entity_type = 'path') AS paths,
           (SELECT count(*) FROM star_events x WHERE x.repo = n.repo) AS stars,
           (SELECT count(*) FROM stored_star_daily x WHERE x.repo = n.repo) AS stored_stars,
           (SELECT count(*) FROM star_samples x WHERE x.repo = n.repo) AS samples,
           (SELECT count(*) FROM fork_events x WHERE x.repo = n.repo) AS forks
    FROM names n
    WHERE n.repo IS NOT NULL
)
SELECT *, CASE WHEN fragments = 0 AND prior = 0 THEN 'error' ELSE 'ok' END AS status
FROM c
