-- Daily visitor rate of each repository's seven leading (shortened) paths.
SELECT repo, rank, entity, time, views_unique, views_unique_norm
FROM {_leader_series} WHERE entity_type = 'path'
