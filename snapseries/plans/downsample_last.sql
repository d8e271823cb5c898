-- Every leader grid thinned to end-anchored 5-day bins, whatever its size.
SELECT repo, entity_type, entity, time, views_unique FROM {_leader_thinned}
