-- Sampled totals with times cut to whole seconds; repeats kept.
SELECT repo, to_timestamp(epoch_us(sampled_at) // 1000000) AS sampled_at, stargazers_count
FROM star_samples
