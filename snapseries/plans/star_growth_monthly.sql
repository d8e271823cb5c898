-- Highest daily star total per UTC month and the gain over the previous month with data.
WITH m AS (
    SELECT repo,
           CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS month,
           max(stars_cumulative) AS stars
    FROM {star_history}
    GROUP BY ALL
)
SELECT repo, month, stars, stars - lag(stars) OVER (PARTITION BY repo ORDER BY month) AS gained
FROM m
