-- Longest character-wise common prefix of all distinct path values per repo.
WITH mm AS (
    SELECT repo, min(entity) AS lo, max(entity) AS hi
    FROM top_snapshots WHERE entity_type = 'path'
    GROUP BY repo
),
mismatch AS (
    SELECT repo, lo, least(length(lo), length(hi)) AS n,
           (SELECT min(i) FROM range(1, least(length(lo), length(hi)) + 1) t(i)
             WHERE substring(lo, i, 1) <> substring(hi, i, 1)) AS first_diff
    FROM mm
)
SELECT repo, substring(lo, 1, coalesce(first_diff - 1, n)) AS prefix
FROM mismatch
