-- Leader series of both list types: the grid, or its 5-day thinning above 3,000 cells.
WITH g AS (
    SELECT * FROM {_leader_grid}
),
size AS (
    SELECT repo, entity_type, count(*) AS cells FROM g GROUP BY repo, entity_type
),
t AS (
    SELECT * FROM {_leader_thinned}
),
chosen AS (
    SELECT g.* FROM g JOIN size s USING (repo, entity_type) WHERE s.cells <= 3000
    UNION ALL
    SELECT t.* FROM t JOIN size s USING (repo, entity_type) WHERE s.cells > 3000
)
SELECT repo, entity_type, CAST(rank AS INTEGER) AS rank, entity, time, views_unique,
       CAST(views_unique AS DOUBLE) / 14.0 AS views_unique_norm
FROM chosen
