-- Each valid request joined to the matches in its window, and to the offers of the next 48 hours.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
),
asks AS (
    SELECT *, dph_total_usd / num_gpus AS price
    FROM tiered WHERE availability_state = 'available' AND dph_total_usd > 0 AND num_gpus > 0
),
pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
    FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM offers_raw)
),
matched AS (
    SELECT DISTINCT host_tier, gpu_name, num_gpus, prev_ts, ts, price
    FROM (SELECT * EXCLUDE (ts), ts AS prev_ts FROM asks)
    JOIN pairs USING (gpu_name, num_gpus, prev_ts)
    JOIN (
        SELECT DISTINCT host_tier, gpu_name, num_gpus, machine_id, ts
        FROM tiered WHERE availability_state = 'rented'
    ) USING (host_tier, gpu_name, num_gpus, machine_id, ts)
),
asked AS (
    SELECT request_id, gpu_name, num_gpus, coalesce(host_tier, 'all') AS host_tier, asked_at,
        epoch_us(asked_at) - 3600000000 * coalesce(lookback_hours, 168) AS since_us,
        asked_at + INTERVAL 48 HOUR AS deadline
    FROM market_requests
    WHERE coalesce(host_tier, 'all') IN ('all', 'verified', 'deverified', 'unverified')
        AND coalesce(lookback_hours, 168) >= 1
),
bids AS (
    SELECT request_id, first(price ORDER BY ts DESC, price) AS bid
    FROM asked JOIN matched USING (host_tier, gpu_name, num_gpus)
    WHERE epoch_us(prev_ts) >= since_us AND ts <= asked_at
    GROUP BY request_id
),
fills AS (
    SELECT request_id, ts AS filled_ts, offer_id, price AS paid_price
    FROM asked JOIN bids USING (request_id) JOIN asks USING (host_tier, gpu_name, num_gpus)
    WHERE ts > asked_at AND ts <= deadline AND price <= bid
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, price, offer_id) = 1
)
SELECT request_id, bid,
    CASE WHEN bid IS NULL THEN 'no_bid' WHEN filled_ts IS NOT NULL THEN 'filled'
        WHEN (SELECT max(ts) FROM offers_raw) < deadline THEN 'open' ELSE 'expired' END AS outcome,
    filled_ts, offer_id, paid_price
FROM asked LEFT JOIN bids USING (request_id) LEFT JOIN fills USING (request_id)
