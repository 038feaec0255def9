-- Each day's violations of the eleven quality rules.
WITH days AS (
    SELECT CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS row_count,
        count(*) FILTER (offer_id = 0) AS no_offer_id,
        count(*) FILTER (machine_id = 0) AS no_machine_id,
        count(*) FILTER (coalesce(gpu_name, '') = '') AS no_gpu_name,
        count(*) FILTER (coalesce(num_gpus, 0) < 1) AS bad_gpu_count,
        count(*) FILTER (coalesce(dph_total_usd, 0) <= 0) AS bad_price,
        count(*) FILTER (reliability2 < 0 OR reliability2 > 1) AS bad_reliability,
        count(*) FILTER (verified IS NULL OR deverified IS NULL) AS no_tier,
        count(*) FILTER (verified = 1 AND deverified = 1) AS both_tiers,
        count(*) - count(*) FILTER (availability_state IN ('available', 'rented', 'unavailable'))
            AS bad_state,
        count(*) FILTER (availability_state = 'rented' AND rented IS DISTINCT FROM 1)
            AS rented_not_flagged,
        count(*) - count(DISTINCT (ts, offer_id)) AS repeated_key
    FROM offers_raw
    GROUP BY date
)
SELECT date, rule_name, violations, row_count
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (date, row_count)) INTO NAME rule_name VALUE violations)
