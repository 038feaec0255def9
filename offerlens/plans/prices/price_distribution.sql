-- Mean and percentiles of each model's prices, rented and available.
SELECT gpu_name, availability_state, count(*) AS row_count, count(dph_total_usd) AS priced_rows,
    avg(dph_total_usd) AS avg_price,
    quantile_cont(dph_total_usd, 0.1) AS p10_price,
    quantile_cont(dph_total_usd, 0.5) AS median_price,
    quantile_cont(dph_total_usd, 0.9) AS p90_price
FROM offers_raw
WHERE availability_state IN ('rented', 'available')
GROUP BY gpu_name, availability_state
