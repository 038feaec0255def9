-- All-time utilisation by rows, per model and size.
WITH counts AS (
    SELECT gpu_name,
        CASE WHEN num_gpus > 10 THEN '10x+' WHEN num_gpus >= 1 THEN num_gpus || 'x'
            ELSE 'unknown' END AS gpus,
        count(*) AS n,
        count(*) FILTER (rentable = 0) AS assumed, count(*) FILTER (rented = 1) AS flagged
    FROM offers_raw
    GROUP BY ALL
)
SELECT gpu_name, gpus, (20000 * assumed + n) // (2 * n) / 100 AS time_pct_assumed,
    (20000 * flagged + n) // (2 * n) / 100 AS time_pct_api, n AS occupancy_samples
FROM counts
