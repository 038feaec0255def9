-- Offers far from their model's median unit price of the day.
WITH priced AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date,
        dph_total_usd / (num_gpus * coalesce(gpu_frac, 1)) AS price,
        median(price) OVER (PARTITION BY date, gpu_name) AS middle
    FROM offers_raw
    WHERE gpu_name IS NOT NULL AND dph_total_usd > 0 AND num_gpus > 0 AND coalesce(gpu_frac, 1) > 0
)
SELECT date, gpu_name, offer_id, if(price > middle, 'high', 'low') AS direction,
    count(*) AS outlier_rows, min(ts) AS first_ts,
    arg_max(price, abs(ln(price / middle))) AS extreme_price, any_value(middle) AS median_price
FROM priced
WHERE price NOT BETWEEN middle / 4 AND middle * 4
GROUP BY date, gpu_name, offer_id, direction
