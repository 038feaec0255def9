-- The newest snapshot's offers under each of their host tiers.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
)
SELECT host_tier, gpu_name, num_gpus, ts, offer_id,
    dph_total_usd / nullif(num_gpus, 0) AS price_per_gpu, availability_state
FROM tiered
WHERE ts = (SELECT max(ts) FROM offers_raw) AND gpu_name IS NOT NULL AND num_gpus IS NOT NULL
