-- Time-weighted supply, demand and spending per day and model.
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
    WHERE offer_id <> 0
),
timed AS (
    SELECT *, CAST(
        coalesce(lead(epoch(ts)) OVER (PARTITION BY offer_id ORDER BY row_no), epoch(ts) + 360)
        - epoch(ts) AS BIGINT
    ) AS seconds
    FROM numbered
),
pieces AS (
    SELECT *, coalesce(num_gpus, 0) * coalesce(gpu_frac, 1) AS gpus,
        (least(epoch(ts) + seconds, (day + 1) * 86400) - greatest(epoch(ts), day * 86400)) / 3600
            AS hours
    FROM (
        SELECT *, unnest(generate_series(
            CAST(floor(epoch(ts) / 86400) AS BIGINT),
            CAST(floor((epoch(ts) + seconds) / 86400) AS BIGINT)
        )) AS day
        FROM timed
    )
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS date, gpu_name, sum(hours) AS offer_hours,
    coalesce(sum(hours * gpus) FILTER (availability_state = 'rented'), 0) AS rented_gpu_hours,
    coalesce(sum(hours * gpus) FILTER (availability_state = 'available'), 0) AS available_gpu_hours,
    coalesce(sum(hours * dph_total_usd) FILTER (availability_state = 'rented'), 0) AS spend_usd,
    rented_gpu_hours / nullif(rented_gpu_hours + available_gpu_hours, 0) AS occupancy
FROM pieces
WHERE hours > 0
GROUP BY day, gpu_name
