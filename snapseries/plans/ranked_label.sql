-- One line per repository and list type naming its fifteen leaders in rank order.
SELECT repo, entity_type,
       string_agg(printf('%02d: `%s`', rank, entity), ', ' ORDER BY rank) AS label
FROM {_leader_ranks}
WHERE rank <= 15
GROUP BY repo, entity_type
