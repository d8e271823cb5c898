-- Fragment files with repository and snapshot time parsed from the path.
SELECT path,
       split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS repo,
       CASE WHEN regexp_full_match(substring(split_part(path, '/', 3), 1, 17), '\d{4}-\d{2}-\d{2}_\d{6}')
            THEN CAST(try_strptime(substring(split_part(path, '/', 3), 1, 17), '%Y-%m-%d_%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS snapshot_time
FROM snapshot_files
WHERE suffix(split_part(path, '/', 3), '_views_clones_series_fragment.csv')
