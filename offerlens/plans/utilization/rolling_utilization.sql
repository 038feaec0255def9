-- Occupancy and mean price over the 24 hours up to each snapshot.
SELECT gpu_name, geolocation, ts,
    count(*) FILTER (availability_state = 'rented') OVER last_day AS rented_count,
    count(*) FILTER (availability_state = 'available') OVER last_day AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy,
    avg(dph_total_usd) OVER last_day AS avg_price
FROM offers_raw
WINDOW last_day AS (
    PARTITION BY gpu_name, geolocation
    ORDER BY epoch(ts) RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW
)
QUALIFY row_number() OVER (PARTITION BY gpu_name, geolocation, ts) = 1
