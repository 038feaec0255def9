-- Model, region and price band, ranked by last week's occupancy.
WITH banded AS (
    SELECT *, dph_total_usd / nullif(num_gpus, 0) AS amount,
        CAST([0.1, 0.25, 0.5, 1, 2, 4] AS DOUBLE[]) AS edges,
        if(amount IS NULL, NULL, CAST(len(list_filter(edges, lambda e: e <= amount)) AS INTEGER))
            AS band
    FROM offers_raw
),
combinations AS (
    SELECT gpu_name, geolocation, band,
        count(*) FILTER (availability_state = 'rented') AS rented_count,
        count(*) FILTER (availability_state = 'available') AS available_count,
        rented_count / nullif(rented_count + available_count, 0) AS occupancy
    FROM banded
    WHERE epoch(ts) >= epoch((SELECT max(ts) FROM offers_raw)) - 168 * 3600
    GROUP BY gpu_name, geolocation, band
    HAVING rented_count + available_count >= 100
)
SELECT *, rank() OVER (ORDER BY occupancy DESC) AS appeal_rank,
    rank() OVER (PARTITION BY gpu_name ORDER BY occupancy DESC) AS rank_in_model
FROM combinations
