-- Each cohort's newest snapshot.
SELECT gpu_name, num_gpus, ts,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy,
    min(dph_total_usd / nullif(num_gpus, 0)) FILTER (availability_state = 'available') AS min_price,
    ts = max(ts) OVER () AS is_current
FROM (
    SELECT * FROM offers_raw
    WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY gpu_name, num_gpus)
)
GROUP BY gpu_name, num_gpus, ts
