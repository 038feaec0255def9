-- Each valid request joined to its rows in the snapshot newest at the time.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
),
asked AS (
    SELECT request_id, gpu_name, num_gpus, coalesce(host_tier, 'all') AS host_tier, asked_at
    FROM market_requests
    WHERE coalesce(host_tier, 'all') IN ('all', 'verified', 'deverified', 'unverified')
)
SELECT request_id, snapshot_ts,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy,
    min(price) FILTER (availability_state = 'available') AS min_price,
    median(price) FILTER (availability_state = 'available') AS median_price
FROM asked
ASOF LEFT JOIN (SELECT DISTINCT ts AS snapshot_ts FROM offers_raw) ON asked_at >= snapshot_ts
LEFT JOIN (SELECT *, dph_total_usd / nullif(num_gpus, 0) AS price FROM tiered) AS tiered
    ON ts = snapshot_ts AND tiered.host_tier = asked.host_tier
    AND tiered.gpu_name = asked.gpu_name AND tiered.num_gpus = asked.num_gpus
GROUP BY request_id, snapshot_ts
