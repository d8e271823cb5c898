-- Fragments from landed views and clones bodies; a side lacking the day stays null.
SELECT repo, snapshot_time, time,
       max(count) FILTER (WHERE kind = 'clones') AS clones_total,
       max(uniques) FILTER (WHERE kind = 'clones') AS clones_unique,
       max(count) FILTER (WHERE kind = 'views') AS views_total,
       max(uniques) FILTER (WHERE kind = 'views') AS views_unique
FROM {_traffic_items}
GROUP BY repo, snapshot_time, time
