-- Repositories whose raw star history must be reloaded.
WITH cur AS (
    SELECT repo, stargazers_count AS current FROM {latest_sample}
),
held AS (
    SELECT repo, count(*) AS held FROM (SELECT DISTINCT repo, user_id, starred_at FROM star_events) GROUP BY repo
),
j AS (
    SELECT c.repo, c.current, h.held,
           CASE WHEN h.held IS NULL THEN 'missing'
                WHEN c.current > 40000 THEN NULL
                WHEN c.current <> h.held THEN 'changed' END AS reason
    FROM cur c LEFT JOIN held h USING (repo)
)
SELECT repo, current, held, reason FROM j WHERE reason IS NOT NULL
