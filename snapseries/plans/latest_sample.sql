-- Last sample per repository; on equal times the greater count.
SELECT repo, sampled_at, stargazers_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY repo ORDER BY sampled_at DESC, stargazers_count DESC) AS r
    FROM star_samples
)
WHERE r = 1
