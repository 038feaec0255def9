-- The lowest bids per GPU that would have found an offer in 50, 90 and 99 % of recent snapshots.
WITH recent AS (
    SELECT * FROM offers_raw WHERE epoch(ts) >= epoch((SELECT max(ts) FROM offers_raw)) - 168 * 3600
),
cheapest AS (
    SELECT gpu_name, num_gpus, min(dph_total_usd / num_gpus) AS price
    FROM recent
    WHERE availability_state = 'available' AND offer_id <> 0 AND gpu_name IS NOT NULL
        AND num_gpus > 0 AND dph_total_usd > 0 AND (gpu_frac IS NULL OR gpu_frac >= 0.999)
    GROUP BY gpu_name, num_gpus, ts
),
cohorts AS (
    SELECT gpu_name, num_gpus, (SELECT count(DISTINCT ts) FROM recent) AS snapshots,
        list(price ORDER BY price) AS prices
    FROM cheapest
    GROUP BY gpu_name, num_gpus
)
SELECT gpu_name, num_gpus, snapshots, len(prices) AS supplied_snapshots,
    prices[(50 * snapshots + 99) // 100] AS bid_50,
    prices[(90 * snapshots + 99) // 100] AS bid_90,
    prices[(99 * snapshots + 99) // 100] AS bid_99
FROM cohorts
