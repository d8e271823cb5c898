-- The wide table in long form: one row per day and leader, null cells kept.
SELECT repo, entity_type, time, CAST(rank AS INTEGER) AS rank, entity, views_unique
FROM {_leader_grid}
