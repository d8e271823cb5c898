-- Daily maximum sampled star total per repository and UTC day.
SELECT repo, to_timestamp((epoch_us(sampled_at) // 86400000000) * 86400) AS time, max(stargazers_count) AS stars
FROM star_samples
GROUP BY ALL
