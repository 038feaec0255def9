-- Last week's occupancy per host tier, cohort and hour.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
)
SELECT host_tier, gpu_name, num_gpus, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
    count(DISTINCT ts) AS snapshots,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM tiered
WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
    AND epoch(ts) >= epoch((SELECT max(ts) FROM offers_raw)) - 168 * 3600
GROUP BY host_tier, gpu_name, num_gpus, hour_start
