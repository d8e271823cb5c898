-- Rows of top-list files with a valid stamp and the declared column set, matched by name.
WITH l AS (
    SELECT *,
           CASE WHEN suffix(name, '_top_referrers_snapshot.csv') THEN 'referrer'
                WHEN suffix(name, '_top_paths_snapshot.csv') THEN 'path' END AS entity_type
    FROM {_snapshot_lines}
    WHERE snapshot_time IS NOT NULL
),
ok AS (
    SELECT *, CASE entity_type WHEN 'referrer' THEN 'referrer' ELSE 'url_path' END AS entity_col FROM l
    WHERE (entity_type = 'referrer' AND list_sort(list_distinct(header)) = ['referrer', 'views_total', 'views_unique'])
       OR (entity_type = 'path' AND list_sort(list_distinct(header)) = ['url_path', 'views_total', 'views_unique'])
)
SELECT repo, entity_type, snapshot_time,
       nullif(fields[list_position(header, entity_col)], '') AS entity,
       CAST(TRY_CAST(nullif(trim(fields[list_position(header, 'views_total')]), '') AS DECIMAL(38, 6)) AS BIGINT) AS views_total,
       CAST(TRY_CAST(nullif(trim(fields[list_position(header, 'views_unique')]), '') AS DECIMAL(38, 6)) AS BIGINT) AS views_unique
FROM ok
