-- The watched cohort's snapshots, with the verified tier's counts and every match spelled out.
WITH cohort AS (
    SELECT *, dph_total_usd / num_gpus AS price,
        CASE WHEN verified = 1 AND deverified = 0 THEN availability_state END AS state
    FROM offers_raw
    WHERE gpu_name = 'Korvel K470' AND num_gpus = 1 AND ts >= TIMESTAMPTZ '2026-04-29 00:00:00Z'
),
snapshots AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev_ts,
        count(*) FILTER (state = 'rented') AS rented_count,
        count(*) FILTER (state = 'available') AS available_count,
        min(price) FILTER (state = 'available') AS min_price
    FROM cohort
    GROUP BY ts
),
matched AS (
    SELECT snapshots.ts, count(*) AS matches, avg(earlier.price) AS avg_clearing_price
    FROM snapshots
    JOIN cohort earlier ON earlier.ts = prev_ts AND earlier.state = 'available'
    JOIN cohort later ON later.ts = snapshots.ts AND later.state = 'rented'
        AND later.machine_id = earlier.machine_id
    GROUP BY snapshots.ts
)
SELECT ts, prev_ts, rented_count, available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy,
    sum(rented_count) OVER in_hour / nullif(sum(rented_count + available_count) OVER in_hour, 0)
        AS hour_occupancy,
    min_price, coalesce(matches, 0) AS matches, avg_clearing_price
FROM snapshots LEFT JOIN matched USING (ts)
WINDOW in_hour AS (PARTITION BY date_trunc('hour', ts))
