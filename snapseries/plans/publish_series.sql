-- A reader of the published table sees exactly the daily traffic rows.
SELECT * FROM {traffic_history}
