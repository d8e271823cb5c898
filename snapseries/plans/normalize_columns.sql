-- Header names per file with a non-empty first line, legacy names mapped.
WITH f AS (
    SELECT path, regexp_replace(string_split(body, chr(10))[1], chr(13) || '$', '') AS first FROM snapshot_files
)
SELECT path,
       list_transform(regexp_extract_all(first || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: CASE replace(x, '"', '')
                    WHEN 'referrers' THEN 'referrer' WHEN 'url_path' THEN 'path' WHEN 'count_total' THEN 'views_total'
                    WHEN 'count_unique' THEN 'views_unique' WHEN 'time_iso8601' THEN 'time'
                    ELSE replace(x, '"', '') END) AS columns
FROM f
WHERE first <> ''
