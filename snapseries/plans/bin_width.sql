-- Extent of the spliced star series and its thinning bin width in hours.
SELECT repo, min(time) AS lo, max(time) AS hi, count(*) AS points,
       greatest(1, ((epoch_us(max(time)) - epoch_us(min(time))) // 3600000000) // 100) AS width_hours
FROM {_star_series}
GROUP BY repo
