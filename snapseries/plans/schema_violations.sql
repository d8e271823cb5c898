-- Files whose name or column set breaks the declared layout, one reason each.
WITH f AS (
    SELECT path, split_part(path, '/', 3) AS name,
           string_split(body, chr(10)) AS lines
    FROM snapshot_files
),
h AS (
    SELECT path, name,
           list_transform(
               regexp_extract_all(regexp_replace(lines[1], chr(13) || '$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda x: CASE WHEN x = 'referrers' THEN 'referrer' WHEN x = 'count_total' THEN 'views_total'
                         WHEN x = 'count_unique' THEN 'views_unique' ELSE replace(x, '"', '') END) AS header,
           len(list_filter(list_slice(lines, 2, len(lines)), lambda x: trim(x) <> '')) > 0 AS has_data,
           CASE WHEN suffix(name, '_views_clones_series_fragment.csv') THEN ['clones_total', 'clones_unique', 'time_iso8601', 'views_total', 'views_unique']
                WHEN suffix(name, '_top_referrers_snapshot.csv') THEN ['referrer', 'views_total', 'views_unique']
                WHEN suffix(name, '_top_paths_snapshot.csv') THEN ['url_path', 'views_total', 'views_unique'] END AS declared,
           regexp_full_match(substring(name, 1, 17), '\d{4}-\d{2}-\d{2}_\d{6}')
               AND try_strptime(substring(name, 1, 17), '%Y-%m-%d_%H%M%S') IS NOT NULL AS stamped
    FROM f
),
r AS (
    SELECT path,
           CASE WHEN NOT stamped THEN 'no_stamp'
                WHEN declared IS NULL THEN 'unknown_kind'
                WHEN has_data AND list_sort(list_distinct(header)) <> declared THEN 'columns' END AS reason
    FROM h
)
SELECT path, reason FROM r WHERE reason IS NOT NULL
