-- Daily maxima from fragments alone: null cells count 0, no snapshot excluded.
SELECT repo, time,
       max(coalesce(clones_total, 0)) AS clones_total,
       max(coalesce(clones_unique, 0)) AS clones_unique,
       max(coalesce(views_total, 0)) AS views_total,
       max(coalesce(views_unique, 0)) AS views_unique
FROM traffic_fragments
GROUP BY repo, time
