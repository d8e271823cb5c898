-- The streamed table ends equal to the batch daily traffic table.
SELECT * FROM {traffic_history}
