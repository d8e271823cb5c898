-- Repositories ranked by summed daily unique views, ties by name.
SELECT repo,
       row_number() OVER (ORDER BY views_unique DESC, repo ASC) AS rank,
       views_unique, clones_unique
FROM {traffic_totals}
