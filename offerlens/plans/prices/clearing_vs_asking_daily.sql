-- Clearing against asking prices per cohort and day. Every match is spelled out, which suits small
-- tables only.
WITH identified AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM offers_raw),
pairs AS (
    SELECT *, lag(ts) OVER (PARTITION BY gpu_name, num_gpus ORDER BY ts) AS prev_ts
    FROM (SELECT DISTINCT gpu_name, num_gpus, ts FROM offers_raw)
    WHERE gpu_name IS NOT NULL AND num_gpus IS NOT NULL
),
matched AS (
    SELECT row_id, gpu_name, num_gpus, machine_id, prev_ts, ts, price
    FROM (
        SELECT * EXCLUDE (ts), ts AS prev_ts, dph_total_usd / nullif(num_gpus, 0) AS price
        FROM identified WHERE availability_state = 'available'
    )
    JOIN pairs USING (gpu_name, num_gpus, prev_ts)
    JOIN (
        SELECT gpu_name, num_gpus, machine_id, ts
        FROM identified WHERE availability_state = 'rented'
    ) USING (gpu_name, num_gpus, machine_id, ts)
),
cleared AS (
    SELECT gpu_name, num_gpus, CAST(timezone('UTC', prev_ts) AS DATE) AS date,
        count(DISTINCT row_id) AS cleared_rows, count(*) AS matches,
        avg(price) AS avg_clearing_price
    FROM matched
    GROUP BY ALL
),
asking AS (
    SELECT gpu_name, num_gpus, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS asking_rows,
        avg(dph_total_usd / nullif(num_gpus, 0)) AS avg_asking_price
    FROM offers_raw
    WHERE availability_state = 'available' AND gpu_name IS NOT NULL AND num_gpus IS NOT NULL
    GROUP BY ALL
)
SELECT gpu_name, num_gpus, date, asking_rows, coalesce(cleared_rows, 0) AS cleared_rows,
    coalesce(matches, 0) AS matches, avg_asking_price, avg_clearing_price,
    avg_clearing_price / nullif(avg_asking_price, 0) AS price_ratio
FROM asking LEFT JOIN cleared USING (gpu_name, num_gpus, date)
