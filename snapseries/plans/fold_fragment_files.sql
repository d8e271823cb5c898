-- Each traffic file: retired or quarantined with the first reason against it, its data lines and the days it adds.
WITH lines AS (
    SELECT *, fields[list_position(header, 'time_iso8601')] AS time_text,
           list_transform(['clones_total', 'clones_unique', 'views_total', 'views_unique'],
                          lambda m: trim(fields[list_position(header, m)])) AS counts
    FROM {_snapshot_lines} WHERE name LIKE '%\_views\_clones\_series\_fragment.csv' ESCAPE '\'
),
rows AS (
    SELECT path, repo, snapshot_time,
           try_strptime(trim(time_text), '%Y-%m-%d %H:%M:%S%z') AS time,
           list_sort(header) = ['clones_total', 'clones_unique', 'time_iso8601', 'views_total', 'views_unique'] AS named,
           len(fields) = len(header) AND list_bool_and(list_transform(counts, lambda c: regexp_full_match(c, '(\d+([.]0*)?)?'))) AS whole
    FROM lines
),
judged AS (
    SELECT f.path, any_value(r.repo) AS repo, count(r.path) AS n,
           CASE WHEN try_strptime(substring(split_part(f.path, '/', 3), 1, 17), '%Y-%m-%d_%H%M%S') IS NULL THEN 'no_stamp'
                WHEN bool_or(NOT named) THEN 'columns'
                WHEN bool_or(r.path IS NOT NULL AND (time IS NULL OR NOT whole)) THEN 'values'
                WHEN bool_or(time > snapshot_time) THEN 'future' END AS reason
    FROM snapshot_files f LEFT JOIN rows r USING (path)
    WHERE f.path LIKE '%\_views\_clones\_series\_fragment.csv' ESCAPE '\'
    GROUP BY f.path
),
new AS (
    SELECT path, count(DISTINCT time) AS days FROM rows
    WHERE (repo, time) NOT IN (SELECT (repo, time) FROM prior_traffic) GROUP BY path
)
SELECT path, CASE WHEN reason IS NULL THEN 'retired' ELSE 'quarantined' END AS action, reason,
       CASE WHEN reason IS NULL THEN n ELSE 0 END AS rows,
       CASE WHEN reason IS NULL THEN coalesce(days, 0) ELSE 0 END AS new_days
FROM judged LEFT JOIN new USING (path)
