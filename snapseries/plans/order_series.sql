-- Daily traffic numbered in time order within each repository.
SELECT repo, time,
       row_number() OVER (PARTITION BY repo ORDER BY time) AS seq,
       views_total, views_unique, clones_total, clones_unique
FROM {traffic_history}
