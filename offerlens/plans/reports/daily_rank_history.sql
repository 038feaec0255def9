-- The latest report's ranking at each day's last snapshot.
WITH closing AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date,
        CASE WHEN num_gpus > 10 THEN '10x+' WHEN num_gpus >= 1 THEN num_gpus || 'x'
            ELSE 'unknown' END AS gpus
    FROM offers_raw
    QUALIFY ts = max(ts) OVER (PARTITION BY date)
),
ranked AS (
    SELECT date, gpu_name, gpus, max(ts) AS close_ts, count(*) AS offers_total,
        count(*) FILTER (rentable = 1) AS offers_avail,
        count(*) FILTER (rentable = 0) AS offers_util_assumed,
        (2000 * offers_util_assumed + offers_total) // (2 * offers_total) / 10 AS util_pct_assumed,
        dense_rank() OVER (
            PARTITION BY date
            ORDER BY offers_util_assumed DESC, util_pct_assumed DESC, offers_avail DESC
        ) AS util_rank
    FROM closing
    GROUP BY date, gpu_name, gpus
)
SELECT today.*, yesterday.util_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
    ON yesterday.date = today.date - 1 AND yesterday.gpus = today.gpus
    AND yesterday.gpu_name IS NOT DISTINCT FROM today.gpu_name
