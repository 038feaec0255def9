-- Last week's clearing prices per host tier and cohort. Every match is spelled out, which suits
-- small tables only.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
),
pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
    FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM offers_raw)
    WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
),
matched AS (
    SELECT host_tier, gpu_name, num_gpus, machine_id, prev_ts, ts, price
    FROM (
        SELECT * EXCLUDE (ts), ts AS prev_ts, dph_total_usd / nullif(num_gpus, 0) AS price
        FROM tiered WHERE availability_state = 'available'
    )
    JOIN pairs USING (gpu_name, num_gpus, prev_ts)
    JOIN (
        SELECT host_tier, gpu_name, num_gpus, machine_id, ts
        FROM tiered WHERE availability_state = 'rented'
    ) USING (host_tier, gpu_name, num_gpus, machine_id, ts)
)
SELECT host_tier, gpu_name, num_gpus, count(*) AS matches, count(DISTINCT machine_id) AS machines,
    min(price) AS min_price, avg(price) AS avg_price, median(price) AS median_price,
    max(price) AS max_price
FROM matched
WHERE epoch(prev_ts) >= epoch((SELECT max(ts) FROM offers_raw)) - 168 * 3600
GROUP BY host_tier, gpu_name, num_gpus
