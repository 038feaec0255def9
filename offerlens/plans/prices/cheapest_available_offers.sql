-- Each cohort's three cheapest whole-GPU offers in the newest snapshot.
WITH candidates AS (
    SELECT * FROM offers_raw
    WHERE ts = (SELECT max(ts) FROM offers_raw) AND availability_state = 'available'
        AND offer_id <> 0 AND gpu_name IS NOT NULL AND num_gpus > 0 AND dph_total_usd > 0
        AND (gpu_frac IS NULL OR gpu_frac >= 0.999)
    QUALIFY row_number() OVER (
        PARTITION BY gpu_name, num_gpus, offer_id ORDER BY dph_total_usd, machine_id
    ) = 1
)
SELECT gpu_name, num_gpus,
    CAST(row_number() OVER (cohort ORDER BY dph_total_usd, offer_id) AS INTEGER) AS price_rank,
    offer_id, machine_id, dph_total_usd / num_gpus AS price_per_gpu,
    count(*) OVER cohort AS cohort_offers
FROM candidates
WINDOW cohort AS (PARTITION BY gpu_name, num_gpus)
QUALIFY price_rank <= 3
