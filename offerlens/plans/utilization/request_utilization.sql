-- Each valid request joined to all rows of its window, cohort and tier.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
),
asked AS (
    SELECT request_id, gpu_name, num_gpus, coalesce(host_tier, 'all') AS host_tier,
        epoch_us(asked_at) AS until_us,
        epoch_us(asked_at) - 3600000000 * coalesce(lookback_hours, 168) AS since_us
    FROM market_requests
    WHERE coalesce(host_tier, 'all') IN ('all', 'verified', 'deverified', 'unverified')
        AND coalesce(lookback_hours, 168) >= 1
)
SELECT request_id, count(DISTINCT ts) AS snapshots,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM asked
LEFT JOIN tiered ON tiered.host_tier = asked.host_tier
    AND tiered.gpu_name = asked.gpu_name AND tiered.num_gpus = asked.num_gpus
    AND epoch_us(ts) BETWEEN since_us AND until_us
GROUP BY request_id
