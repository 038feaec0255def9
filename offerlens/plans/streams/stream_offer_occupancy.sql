-- Each offer's seconds of every kind of time.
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
SELECT offer_id, count(*) AS samples, max(ts) AS last_ts,
    CAST(sum(seconds) AS BIGINT) AS total_seconds,
    CAST(sum(if(rentable <> 0, seconds, 0)) AS BIGINT) AS available_seconds,
    CAST(sum(if(rentable = 0, seconds, 0)) AS BIGINT) AS assumed_rented_seconds,
    CAST(sum(if(rentable IS NULL, seconds, 0)) AS BIGINT) AS unknown_seconds,
    CAST(sum(if(rented <> 0, seconds, 0)) AS BIGINT) AS api_rented_seconds
FROM timed
GROUP BY offer_id
