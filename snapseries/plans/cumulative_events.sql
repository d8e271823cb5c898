-- Every distinct star numbered per repository by starred_at, then user_id.
WITH stars AS (
    SELECT DISTINCT repo, user_id, starred_at FROM star_events
)
SELECT repo, user_id, starred_at,
       row_number() OVER (PARTITION BY repo ORDER BY starred_at, user_id) AS n
FROM stars
