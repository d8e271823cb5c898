-- Entities ranked per (repo, entity_type) by peak daily unique views, ties by name.
WITH daily AS (
    SELECT repo, entity_type, entity,
           to_timestamp((epoch_us(snapshot_time) // 86400000000) * 86400) AS time,
           max(views_unique) AS views_unique
    FROM {_named_top}
    GROUP BY ALL
)
SELECT repo, entity_type, entity, max(views_unique) AS peak,
       row_number() OVER (PARTITION BY repo, entity_type ORDER BY max(views_unique) DESC, entity ASC) AS rank
FROM daily
GROUP BY repo, entity_type, entity
