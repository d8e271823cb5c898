-- Per owner and month: traffic sums, stars, forks, and persons counted once in the month of their first star.
WITH stars AS (
    SELECT DISTINCT split_part(repo, '/', 1) AS owner, repo, user_id, starred_at, date_trunc('month', starred_at)::DATE AS month FROM star_events
),
forks AS (
    SELECT split_part(repo, '/', 1) AS owner, date_trunc('month', min(created_at))::DATE AS month FROM fork_events GROUP BY repo, fork_id
),
traffic AS (
    SELECT split_part(repo, '/', 1) AS owner, date_trunc('month', time)::DATE AS month, sum(clones_total) AS clones_total,
           sum(clones_unique) AS clones_unique, sum(views_total) AS views_total, sum(views_unique) AS views_unique
    FROM {traffic_history} GROUP BY ALL
),
months AS (SELECT owner, month FROM stars UNION SELECT owner, month FROM forks UNION SELECT owner, month FROM traffic),
persons AS (SELECT owner, user_id, min(month) AS month FROM stars WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT m.owner, m.month, clones_total, clones_unique, views_total, views_unique,
       (SELECT count(*) FROM stars s WHERE s.owner = m.owner AND s.month = m.month) AS stars,
       (SELECT count(*) FROM forks f WHERE f.owner = m.owner AND f.month = m.month) AS forks,
       (SELECT count(*) FROM persons p WHERE p.owner = m.owner AND p.month = m.month) AS new_stargazers,
       (SELECT count(*) FROM persons p WHERE p.owner = m.owner AND p.month <= m.month) AS stargazers
FROM months m LEFT JOIN traffic t ON t.owner = m.owner AND t.month = m.month WHERE m.month IS NOT NULL
