-- The streamed entity table ends equal to the batch daily maxima.
SELECT * FROM {entity_daily_max}
