-- The streamed change log ends equal to the batch change log.
SELECT * FROM {refresh_star_counts}
