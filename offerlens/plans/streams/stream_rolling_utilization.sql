-- Occupancy and mean price in six-hour windows that start every hour.
SELECT gpu_name, geolocation, to_timestamp(first_hour * 3600) AS window_start,
    to_timestamp((first_hour + 6) * 3600) AS window_end,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy,
    avg(dph_total_usd) AS avg_price
FROM (SELECT *, floor(epoch(ts) / 3600) - unnest(range(6)) AS first_hour FROM offers_raw)
GROUP BY gpu_name, geolocation, first_hour
