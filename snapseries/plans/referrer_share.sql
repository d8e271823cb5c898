-- Each leading referrer's summed daily unique count and its share of all listed referrers' sum.
WITH daily AS (
    SELECT repo, entity_type, entity,
           to_timestamp((epoch_us(snapshot_time) // 86400000000) * 86400) AS time,
           max(views_unique) AS views_unique
    FROM {_named_top}
    GROUP BY ALL
),
ranks AS (
    SELECT repo, entity_type, entity, rank FROM {_leader_ranks}
),
totals AS (
    SELECT repo, entity_type, sum(views_unique) AS total FROM daily GROUP BY ALL
)
SELECT d.repo,
       CAST(r.rank AS INTEGER) AS rank,
       d.entity,
       count(d.views_unique) AS days,
       CAST(coalesce(sum(d.views_unique), 0) AS BIGINT) AS views_unique_sum,
       CAST(coalesce(sum(d.views_unique), 0) AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS share
FROM daily d
JOIN ranks r USING (repo, entity_type, entity)
JOIN totals t USING (repo, entity_type)
WHERE d.entity_type = 'referrer' AND r.rank <= 7
GROUP BY d.repo, r.rank, d.entity, t.total
