-- Every leader grid in end-anchored 5-day bins of last known values, empty bins as nulls.
WITH g AS (
    SELECT * FROM {_leader_grid}
),
span AS (
    SELECT repo, entity_type, min(epoch_us(time)) AS lo_us, max(epoch_us(time)) AS hi_us
    FROM g GROUP BY repo, entity_type
),
labelled AS (
    SELECT g.repo, g.entity_type, g.entity, g.time, g.views_unique,
           s.hi_us - ((s.hi_us - epoch_us(g.time)) // 432000000000) * 432000000000 AS label_us
    FROM g JOIN span s USING (repo, entity_type)
),
last_known AS (
    SELECT repo, entity_type, entity, label_us, arg_max(views_unique, time) AS views_unique
    FROM labelled WHERE views_unique IS NOT NULL
    GROUP BY repo, entity_type, entity, label_us
),
labels AS (
    SELECT repo, entity_type,
           unnest(range(hi_us - ((hi_us - lo_us) // 432000000000) * 432000000000, hi_us + 1, 432000000000)) AS label_us
    FROM span
),
leaders AS (
    SELECT DISTINCT repo, entity_type, rank, entity FROM g
)
SELECT l.repo, l.entity_type, ld.rank, ld.entity, to_timestamp(l.label_us / 1000000) AS time, k.views_unique
FROM labels l
JOIN leaders ld ON l.repo = ld.repo AND l.entity_type = ld.entity_type
LEFT JOIN last_known k ON k.repo = l.repo AND k.entity_type = l.entity_type AND k.entity = ld.entity AND k.label_us = l.label_us
