-- Last week's occupancy per cohort and snapshot.
SELECT gpu_name, num_gpus, ts,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM offers_raw
WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
    AND epoch(ts) >= epoch((SELECT max(ts) FROM offers_raw)) - 168 * 3600
GROUP BY gpu_name, num_gpus, ts
