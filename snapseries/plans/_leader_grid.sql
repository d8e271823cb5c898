-- The unthinned grid: the seven leaders on every day any of them has a value.
WITH daily AS (
    SELECT repo, entity_type, entity,
           to_timestamp((epoch_us(snapshot_time) // 86400000000) * 86400) AS time,
           max(views_unique) AS views_unique
    FROM {_named_top}
    GROUP BY ALL
),
leaders AS (
    SELECT repo, entity_type, entity, rank FROM {_leader_ranks} WHERE rank <= 7
),
kept AS (
    SELECT d.* FROM daily d JOIN leaders l USING (repo, entity_type, entity)
),
days AS (
    SELECT DISTINCT repo, entity_type, time FROM kept
)
SELECT d.repo, d.entity_type, l.rank, l.entity, d.time, k.views_unique
FROM days d
JOIN leaders l ON d.repo = l.repo AND d.entity_type = l.entity_type
LEFT JOIN kept k ON k.repo = d.repo AND k.entity_type = d.entity_type AND k.entity = l.entity AND k.time = d.time
