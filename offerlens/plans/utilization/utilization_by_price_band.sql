-- Occupancy by model and price band.
WITH banded AS (
    SELECT *, dph_total_usd / nullif(num_gpus, 0) AS amount,
        CAST([0.1, 0.25, 0.5, 1, 2, 4] AS DOUBLE[]) AS edges,
        if(amount IS NULL, NULL, CAST(len(list_filter(edges, lambda e: e <= amount)) AS INTEGER))
            AS band
    FROM offers_raw
)
SELECT gpu_name, band, any_value(edges[band]) AS band_low, any_value(edges[band + 1]) AS band_high,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM banded
GROUP BY gpu_name, band
