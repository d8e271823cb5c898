-- The views pair of the daily traffic table.
SELECT repo, time, views_total AS total, views_unique AS "unique"
FROM {traffic_history}
