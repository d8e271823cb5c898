-- Range, padded maximum and axis scale of each daily metric (threshold 100).
WITH long_form AS (
    UNPIVOT {traffic_history}
    ON clones_total, clones_unique, views_total, views_unique
    INTO NAME metric VALUE value
)
SELECT repo, metric,
       min(value) AS min_value,
       max(value) AS max_value,
       CAST(max(value) AS DOUBLE) * 1.1 AS padded_max,
       CASE WHEN max(value) - min(value) > 100 THEN 'symlog' ELSE 'linear' END AS scale
FROM long_form
GROUP BY repo, metric
