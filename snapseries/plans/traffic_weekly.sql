-- Weekly (Monday-start, UTC) sums of the true daily traffic per repository.
SELECT repo,
       CAST(date_trunc('week', time AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS week,
       CAST(sum(clones_total) AS BIGINT) AS clones_total,
       CAST(sum(clones_unique) AS BIGINT) AS clones_unique,
       CAST(sum(views_total) AS BIGINT) AS views_total,
       CAST(sum(views_unique) AS BIGINT) AS views_unique,
       count(*) AS days
FROM {traffic_history}
GROUP BY ALL
