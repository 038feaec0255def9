-- Each snapshot of a cohort with the one before it.
WITH pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
    FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM offers_raw)
    WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
)
SELECT *, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS gap_seconds FROM pairs
