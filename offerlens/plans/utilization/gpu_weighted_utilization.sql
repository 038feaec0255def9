-- Occupancy by GPUs and by offers, per model and rental type.
SELECT gpu_name, type,
    coalesce(sum(gpus) FILTER (availability_state = 'rented'), 0) AS rented_gpus,
    coalesce(sum(gpus) FILTER (availability_state = 'available'), 0) AS available_gpus,
    rented_gpus / nullif(rented_gpus + available_gpus, 0) AS weighted_occupancy,
    avg(CASE availability_state WHEN 'rented' THEN 1 WHEN 'available' THEN 0 END) AS offer_occupancy
FROM (SELECT *, num_gpus * coalesce(gpu_frac, 1) AS gpus FROM offers_raw)
GROUP BY gpu_name, type
