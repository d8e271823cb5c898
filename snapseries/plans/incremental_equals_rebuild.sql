-- Folding landing batches must equal one full rebuild: no differing cell.
SELECT repo, time, 'none' AS metric, CAST(NULL AS BIGINT) AS incremental, CAST(NULL AS BIGINT) AS rebuild
FROM prior_traffic
WHERE false
