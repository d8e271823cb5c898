-- The wide daily leader table, one column per rank.
SELECT repo, entity_type, time,
       max(views_unique) FILTER (WHERE rank = 1) AS rank_1,
       max(views_unique) FILTER (WHERE rank = 2) AS rank_2,
       max(views_unique) FILTER (WHERE rank = 3) AS rank_3,
       max(views_unique) FILTER (WHERE rank = 4) AS rank_4,
       max(views_unique) FILTER (WHERE rank = 5) AS rank_5,
       max(views_unique) FILTER (WHERE rank = 6) AS rank_6,
       max(views_unique) FILTER (WHERE rank = 7) AS rank_7
FROM {_leader_grid}
GROUP BY repo, entity_type, time
