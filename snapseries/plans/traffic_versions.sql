-- Every state of each repository's daily traffic: the greatest values landed up to each landing, once per distinct set.
WITH bad AS (SELECT repo, snapshot_time FROM traffic_fragments GROUP BY ALL HAVING max(time) > snapshot_time),
landed AS (
    SELECT repo, time, coalesce(landed_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS moment, coalesce(clones_total, 0) AS clones_total,
           coalesce(clones_unique, 0) AS clones_unique, coalesce(views_total, 0) AS views_total, coalesce(views_unique, 0) AS views_unique
    FROM traffic_fragments f ANTI JOIN bad USING (repo, snapshot_time)
    UNION
    SELECT repo, time, TIMESTAMPTZ '0001-01-01 00:00:00+00', clones_total, clones_unique, views_total, views_unique FROM prior_traffic
),
moments AS (SELECT DISTINCT repo, time, moment FROM landed),
states AS (
    SELECT m.repo, m.time, m.moment, max(clones_total) AS clones_total, max(clones_unique) AS clones_unique,
           max(views_total) AS views_total, max(views_unique) AS views_unique
    FROM moments m JOIN landed l ON l.repo = m.repo AND l.time = m.time AND l.moment <= m.moment GROUP BY ALL
),
kept AS (SELECT * EXCLUDE (moment), min(moment) AS moment FROM states GROUP BY ALL)
SELECT repo, time, row_number() OVER w AS version, nullif(moment, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS known_from,
       lead(moment) OVER w AS known_to, clones_total, clones_unique, views_total, views_unique
FROM kept WINDOW w AS (PARTITION BY repo, time ORDER BY moment)
