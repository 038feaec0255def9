-- Occupancy by memory band and rental type.
WITH banded AS (
    SELECT *, gpu_total_ram_gb AS amount,
        CAST([12, 16, 24, 48, 96, 192, 384] AS DOUBLE[]) AS edges,
        if(amount IS NULL, NULL, CAST(len(list_filter(edges, lambda e: e <= amount)) AS INTEGER))
            AS band
    FROM offers_raw
)
SELECT band, type, any_value(edges[band]) AS band_low, any_value(edges[band + 1]) AS band_high,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM banded
GROUP BY band, type
