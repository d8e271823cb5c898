-- Stars of each repository at the end of each 30-day period of its age, and the share of others with fewer.
WITH born AS (SELECT full_name AS repo, min(created_at) AS born FROM repos WHERE full_name IS NOT NULL GROUP BY ALL),
listed AS (SELECT repo, max(fetched_at) AS seen FROM star_events GROUP BY ALL),
followed AS (
    SELECT repo, born, (epoch_us(coalesce(seen, (SELECT max(seen) FROM listed))) - epoch_us(born)) // 2592000000000 AS ages
    FROM born LEFT JOIN listed USING (repo)
),
grid AS (SELECT repo, born, unnest(range(1, ages + 1)) AS age FROM followed WHERE ages >= 1),
stars AS (SELECT DISTINCT repo, user_id, starred_at FROM star_events WHERE starred_at IS NOT NULL),
curves AS (
    SELECT g.repo, g.age, count(s.repo) AS stars
    FROM grid g LEFT JOIN stars s ON s.repo = g.repo AND epoch_us(s.starred_at) < epoch_us(g.born) + g.age * 2592000000000
    GROUP BY ALL
)
SELECT repo, age, stars, count(*) OVER (PARTITION BY age) - 1 AS peers,
       CASE WHEN count(*) OVER (PARTITION BY age) > 1
            THEN (rank() OVER (PARTITION BY age ORDER BY stars) - 1) / (count(*) OVER (PARTITION BY age) - 1) END AS share_below
FROM curves
