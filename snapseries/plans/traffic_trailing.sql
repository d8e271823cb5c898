-- Trailing 14-calendar-day sums of the true daily traffic, per repository and day.
WITH d AS (
    SELECT *, epoch_us(time) // 86400000000 AS day FROM {traffic_history}
)
SELECT repo, time,
       CAST(sum(clones_total) OVER w AS BIGINT) AS clones_total_14d,
       CAST(sum(clones_unique) OVER w AS BIGINT) AS clones_unique_14d,
       CAST(sum(views_total) OVER w AS BIGINT) AS views_total_14d,
       CAST(sum(views_unique) OVER w AS BIGINT) AS views_unique_14d
FROM d
WINDOW w AS (PARTITION BY repo ORDER BY day RANGE BETWEEN 13 PRECEDING AND CURRENT ROW)
