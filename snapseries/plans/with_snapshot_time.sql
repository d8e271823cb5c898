-- Repository, kind and snapshot time of every snapshot file.
WITH f AS (
    SELECT path, split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS repo,
           split_part(path, '/', 3) AS name,
           CASE WHEN regexp_full_match(substring(split_part(path, '/', 3), 1, 17), '\d{4}-\d{2}-\d{2}_\d{6}')
                THEN CAST(try_strptime(substring(split_part(path, '/', 3), 1, 17), '%Y-%m-%d_%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS snapshot_time
    FROM snapshot_files
)
SELECT path, repo,
       CASE WHEN snapshot_time IS NOT NULL THEN regexp_replace(substring(name, 19), '\.csv$', '')
            ELSE regexp_replace(name, '\.csv$', '') END AS kind,
       snapshot_time
FROM f
