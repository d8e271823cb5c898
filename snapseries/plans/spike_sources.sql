-- For each day of unusual traffic: what the first list after it names, and the visitors of the same in the last list before.
WITH days AS (
    SELECT repo, CAST(time AS DATE) AS day, max(views_unique) AS visitors FROM {traffic_history} GROUP BY ALL
),
spikes AS (
    SELECT d.repo, d.day, d.visitors, median(b.visitors) AS usual
    FROM days d JOIN days b ON b.repo = d.repo AND b.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL HAVING count(*) >= 7 AND d.visitors > 5 * median(b.visitors) AND d.visitors > 100 + median(b.visitors)
),
lists AS (
    SELECT repo, entity_type, snapshot_time, entity, max(views_unique) AS visitors FROM top_snapshots GROUP BY ALL
),
around AS (
    SELECT s.*, l.entity_type, min(snapshot_time) FILTER (CAST(snapshot_time AS DATE) > day) AS later,
           max(snapshot_time) FILTER (CAST(snapshot_time AS DATE) < day) AS earlier
    FROM spikes s JOIN lists l ON l.repo = s.repo AND CAST(snapshot_time AS DATE) BETWEEN day - 14 AND day + 13
    GROUP BY ALL
)
SELECT a.repo, a.day, a.visitors, a.usual, a.entity_type, n.entity, o.visitors AS before, n.visitors AS after
FROM around a JOIN lists n ON n.repo = a.repo AND n.entity_type = a.entity_type AND n.snapshot_time = a.later
LEFT JOIN lists o ON o.repo = a.repo AND o.entity_type = a.entity_type AND o.snapshot_time = a.earlier AND o.entity = n.entity
