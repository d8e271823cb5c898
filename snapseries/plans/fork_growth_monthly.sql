-- Fork total at the end of each UTC month with forks and the gain over the previous such month.
WITH m AS (
    SELECT repo,
           CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS month,
           max(forks_cumulative) AS forks
    FROM {fork_history}
    WHERE time IS NOT NULL
    GROUP BY ALL
)
SELECT repo, month, forks, forks - lag(forks) OVER (PARTITION BY repo ORDER BY month) AS gained
FROM m
