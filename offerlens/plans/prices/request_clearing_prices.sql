-- Each valid request joined to the matches within its window and tier. Every match is spelled out,
-- which suits small tables only.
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
),
steps AS (
    SELECT host_tier, gpu_name, num_gpus, prev_ts, ts,
        count(*) AS n, count(price) AS priced, sum(price) AS total
    FROM matched
    GROUP BY ALL
),
asked AS (
    SELECT request_id, gpu_name, num_gpus, coalesce(host_tier, 'all') AS host_tier,
        epoch_us(asked_at) AS until_us,
        epoch_us(asked_at) - 3600000000 * coalesce(lookback_hours, 168) AS since_us
    FROM market_requests
    WHERE coalesce(host_tier, 'all') IN ('all', 'verified', 'deverified', 'unverified')
        AND coalesce(lookback_hours, 168) >= 1
)
SELECT request_id, CAST(coalesce(sum(n), 0) AS BIGINT) AS matches,
    sum(total) / sum(priced) AS avg_clearing_price
FROM asked
LEFT JOIN steps ON steps.host_tier = asked.host_tier
    AND steps.gpu_name = asked.gpu_name AND steps.num_gpus = asked.num_gpus
    AND epoch_us(prev_ts) >= since_us AND epoch_us(ts) <= until_us
GROUP BY request_id
