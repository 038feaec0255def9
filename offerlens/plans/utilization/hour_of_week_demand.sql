-- Occupancy per model, weekday and hour against the model's own.
SELECT gpu_name, CAST(isodow(timezone('UTC', ts)) AS INTEGER) AS weekday,
    CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour_of_day,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy,
    occupancy / nullif(any_value(overall), 0) AS demand_index
FROM (
    SELECT *, avg(CASE availability_state WHEN 'rented' THEN 1 WHEN 'available' THEN 0 END)
        OVER (PARTITION BY gpu_name) AS overall
    FROM offers_raw
)
GROUP BY 1, 2, 3
