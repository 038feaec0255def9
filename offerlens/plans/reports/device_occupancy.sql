-- Time flagged as rented per offer, machine and model.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY offer_id
        ORDER BY ts,
            coalesce(list_position(['available', 'rented', 'unavailable'], availability_state), 4),
            machine_id, gpu_name NULLS FIRST, num_gpus NULLS FIRST, gpu_frac NULLS FIRST,
            gpu_total_ram_gb NULLS FIRST, dph_total_usd NULLS FIRST, reliability2 NULLS FIRST,
            geolocation NULLS FIRST, type NULLS FIRST, rentable NULLS FIRST, rented NULLS FIRST,
            verified NULLS FIRST, deverified NULLS FIRST, availability_state NULLS FIRST
    ) AS row_no
    FROM offers_raw
),
timed AS (
    SELECT *, CAST(
        coalesce(lead(epoch(ts)) OVER (PARTITION BY offer_id ORDER BY row_no), epoch(ts) + 360)
        - epoch(ts) AS BIGINT
    ) AS seconds
    FROM numbered
)
SELECT offer_id, machine_id, gpu_name, (20000 * busy + total) // (2 * total) / 100 AS rented_pct,
    (10 * busy + 18) // 36 / 1000 AS rented_hours, (10 * total + 18) // 36 / 1000 AS total_hours
FROM (
    SELECT offer_id, machine_id, gpu_name, sum(seconds) AS total,
        coalesce(sum(seconds) FILTER (rented = 1), 0) AS busy
    FROM timed
    GROUP BY ALL
    HAVING total > 0
)
