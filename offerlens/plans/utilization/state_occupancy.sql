-- Occupancy in five breakdowns.
SELECT CASE grouping(gpu_name, geolocation, type)
        WHEN 0 THEN 'gpu_region_type' WHEN 3 THEN 'gpu' WHEN 5 THEN 'region' WHEN 6 THEN 'type'
        ELSE 'market' END AS breakdown,
    gpu_name, geolocation, type,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM offers_raw
GROUP BY GROUPING SETS ((gpu_name), (geolocation), (type), (gpu_name, geolocation, type), ())
