-- All-time sums of the daily metrics per repository; uniques summed by day.
SELECT repo,
       CAST(sum(clones_total) AS BIGINT) AS clones_total,
       CAST(sum(clones_unique) AS BIGINT) AS clones_unique,
       CAST(sum(views_total) AS BIGINT) AS views_total,
       CAST(sum(views_unique) AS BIGINT) AS views_unique,
       count(*) AS days
FROM {traffic_history}
GROUP BY repo
