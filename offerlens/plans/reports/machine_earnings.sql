-- Each machine's time-weighted earnings.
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
)
SELECT machine_id, count(DISTINCT offer_id) AS offers, sum(seconds) / 3600 AS offer_hours,
    coalesce(sum(seconds) FILTER (availability_state = 'rented'), 0) / 3600 AS rented_hours,
    coalesce(sum(seconds * dph_total_usd) FILTER (availability_state = 'rented'), 0) / 3600
        AS earnings_usd,
    coalesce(sum(seconds * num_gpus), 0) / 3600 AS gpu_hours,
    earnings_usd / nullif(gpu_hours, 0) AS earnings_per_gpu_hour
FROM timed
GROUP BY machine_id
