-- Earliest and latest date over daily traffic, thinned stars and thinned forks.
WITH parts AS (
    SELECT repo, 'traffic' AS series_name, min(time) AS first, max(time) AS last FROM {traffic_history} GROUP BY repo
    UNION ALL
    SELECT repo, 'stars', min(time), max(time) FROM {star_history_thinned} GROUP BY repo
    UNION ALL
    SELECT repo, 'forks', min(time), max(time) FROM {fork_history_thinned} GROUP BY repo
)
SELECT repo,
       CAST(min(first) AT TIME ZONE 'UTC' AS DATE) AS first_date,
       CAST(max(last) AT TIME ZONE 'UTC' AS DATE) AS last_date,
       CAST(count(DISTINCT series_name) AS INTEGER) AS series
FROM parts
GROUP BY repo
