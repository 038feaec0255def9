-- The slope of being rented on the log price per GPU.
SELECT gpu_name, count(*) AS row_count, avg(y) AS occupancy, exp(avg(x)) AS typical_price,
    if(count(DISTINCT y) > 1 AND max(x) - min(x) >= 0.01, covar_pop(x, y) / var_pop(x), NULL)
        AS slope
FROM (
    SELECT gpu_name, ln(dph_total_usd / num_gpus) AS x, if(availability_state = 'rented', 1, 0) AS y
    FROM offers_raw
    WHERE gpu_name IS NOT NULL AND type = 'on-demand' AND dph_total_usd > 0 AND num_gpus > 0
        AND availability_state IN ('rented', 'available') AND coalesce(gpu_frac, 1) >= 0.999
)
GROUP BY gpu_name
