-- Occupancy per cohort and hour.
SELECT gpu_name, num_gpus, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM offers_raw
WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
GROUP BY gpu_name, num_gpus, hour_start
