-- One row per non-blank data line of every snapshot file, with the file's
-- header (legacy names mapped), its fields split on commas outside quotes,
-- repo, kind suffix and snapshot time.
WITH f AS (
    SELECT path,
           split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS repo,
           split_part(path, '/', 3) AS name,
           string_split(body, chr(10)) AS lines
    FROM snapshot_files
),
h AS (
    SELECT *,
           list_transform(
               regexp_extract_all(regexp_replace(lines[1], chr(13) || '$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda x: CASE WHEN x = 'referrers' THEN 'referrer' WHEN x = 'count_total' THEN 'views_total'
                         WHEN x = 'count_unique' THEN 'views_unique' ELSE replace(x, '"', '') END) AS header,
           CASE WHEN regexp_full_match(substring(name, 1, 17), '\d{4}-\d{2}-\d{2}_\d{6}')
                THEN CAST(try_strptime(substring(name, 1, 17), '%Y-%m-%d_%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS snapshot_time
    FROM f
),
l AS (
    SELECT path, repo, name, header, snapshot_time,
           regexp_replace(unnest(list_slice(lines, 2, len(lines))), chr(13) || '$', '') AS line
    FROM h
)
SELECT path, repo, name, header, snapshot_time,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda x: CASE WHEN x LIKE '"%' THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
FROM l
WHERE trim(line) <> ''
