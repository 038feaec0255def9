-- Each offer's hours and shares of every kind of time. Percentages are rounded in whole-number
-- arithmetic, halves up.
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
),
totals AS (
    SELECT offer_id, first(machine_id ORDER BY row_no) AS machine_id,
        first(gpu_name ORDER BY row_no) AS gpu_name, count(*) AS samples, sum(seconds) AS total,
        coalesce(sum(seconds) FILTER (rentable <> 0), 0) AS available_s,
        coalesce(sum(seconds) FILTER (rentable = 0), 0) AS assumed_rented_s,
        coalesce(sum(seconds) FILTER (rented <> 0), 0) AS api_rented_s,
        coalesce(sum(seconds) FILTER (rentable IS NULL), 0) AS unknown_s
    FROM timed
    GROUP BY offer_id
    HAVING samples >= 2
),
occupancy AS (
    SELECT offer_id, machine_id, gpu_name, samples, (10 * total + 18) // 36 / 1000 AS total_hours,
        (10 * available_s + 18) // 36 / 1000 AS available_hours,
        (10 * assumed_rented_s + 18) // 36 / 1000 AS assumed_rented_hours,
        (10 * api_rented_s + 18) // 36 / 1000 AS api_rented_hours,
        (10 * unknown_s + 18) // 36 / 1000 AS unknown_hours,
        (20000 * available_s + total) // (2 * total) / 100 AS available_pct,
        (20000 * assumed_rented_s + total) // (2 * total) / 100 AS assumed_rented_pct,
        (20000 * api_rented_s + total) // (2 * total) / 100 AS api_rented_pct,
        (20000 * unknown_s + total) // (2 * total) / 100 AS unknown_pct
    FROM totals
)
SELECT * FROM occupancy
