-- On-demand beside interruptible whole-GPU offers, per day and model.
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, gpu_name,
    count(*) FILTER (on_demand) AS on_demand_rows,
    count(*) FILTER (NOT on_demand) AS interruptible_rows,
    avg(taken) FILTER (on_demand) AS on_demand_occupancy,
    avg(taken) FILTER (NOT on_demand) AS interruptible_occupancy,
    median(price) FILTER (on_demand) AS on_demand_price,
    median(price) FILTER (NOT on_demand) AS interruptible_price,
    interruptible_price / nullif(on_demand_price, 0) AS price_ratio
FROM (
    SELECT *, type = 'on-demand' AS on_demand, if(availability_state = 'rented', 1, 0) AS taken,
        dph_total_usd / nullif(num_gpus, 0) AS price
    FROM offers_raw
    WHERE (gpu_frac IS NULL OR gpu_frac >= 0.999) AND type IN ('on-demand', 'interruptible')
        AND availability_state IN ('rented', 'available')
)
GROUP BY date, gpu_name
