-- The matches of each machine and step. Every match is spelled out, which suits small tables only.
WITH pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
    FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM offers_raw)
    WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
),
matched AS (
    SELECT gpu_name, num_gpus, machine_id, prev_ts, ts, price
    FROM (
        SELECT * EXCLUDE (ts), ts AS prev_ts, dph_total_usd / nullif(num_gpus, 0) AS price
        FROM offers_raw WHERE availability_state = 'available'
    )
    JOIN pairs USING (gpu_name, num_gpus, prev_ts)
    JOIN (
        SELECT gpu_name, num_gpus, machine_id, ts
        FROM offers_raw WHERE availability_state = 'rented'
    ) USING (gpu_name, num_gpus, machine_id, ts)
)
SELECT gpu_name, num_gpus, machine_id, ts, prev_ts, count(*) AS matches, min(price) AS min_price,
    avg(price) AS avg_price
FROM matched
GROUP BY ALL
