-- Referrers and shortened paths numbered by all-time peak, ties by name.
SELECT repo, entity_type, entity, peak, CAST(rank AS INTEGER) AS rank FROM {_leader_ranks}
