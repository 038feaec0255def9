-- Models and sizes of the newest snapshot, ranked by use. Percentages are rounded in whole-number
-- arithmetic, halves up.
WITH sized AS (
    SELECT *, CAST(dph_total_usd AS DECIMAL(30, 14)) AS exact_price,
        CASE WHEN num_gpus > 10 THEN '10x+' WHEN num_gpus >= 1 THEN num_gpus || 'x'
            ELSE 'unknown' END AS gpus
    FROM offers_raw
),
past AS (
    SELECT gpu_name, gpus, count(*) AS n,
        count(*) FILTER (rentable = 0) AS assumed, count(*) FILTER (rented = 1) AS flagged
    FROM sized
    GROUP BY gpu_name, gpus
),
present AS (
    SELECT gpu_name, gpus, count(*) AS offers_total,
        count(*) FILTER (rentable = 1) AS offers_avail,
        count(*) FILTER (rentable = 0) AS offers_util_assumed,
        count(*) FILTER (rented = 1) AS offers_util_api,
        count(*) FILTER (rentable = 0 AND (rented = 0 OR rented IS NULL)) AS offers_unflagged,
        count(*) - count(rentable) AS offers_rentable_unknown,
        (2000 * offers_util_assumed + offers_total) // (2 * offers_total) / 10 AS util_pct_assumed,
        (2000 * offers_util_api + offers_total) // (2 * offers_total) / 10 AS util_pct_api,
        CAST(round(
            CAST(sum(exact_price) FILTER (rentable = 1) / count(exact_price) FILTER (rentable = 1)
                AS DECIMAL(30, 12)),
            3
        ) AS DOUBLE) AS price_avail_avg,
        CAST(round(
            CAST(sum(exact_price) FILTER (rentable = 0) / count(exact_price) FILTER (rentable = 0)
                AS DECIMAL(30, 12)),
            3
        ) AS DOUBLE) AS price_util_avg,
        CAST(round(
            CAST(price_util_avg * util_pct_assumed / 100 / nullif(avg(num_gpus), 0)
                AS DECIMAL(30, 12)),
            4
        ) AS DOUBLE) AS ex_price_per_gpu,
        count(*) FILTER (verified = 1) AS verified_offers,
        count(*) FILTER (deverified = 1) AS deverified_offers
    FROM sized
    WHERE ts = (SELECT max(ts) FROM offers_raw)
    GROUP BY gpu_name, gpus
),
latest AS (
    SELECT dense_rank() OVER (
            ORDER BY offers_util_assumed DESC, util_pct_assumed DESC, offers_avail DESC
        ) AS util_rank,
        present.*,
        coalesce((20000 * assumed + n) // (2 * n) / 100, 0) AS time_pct_assumed,
        coalesce((20000 * flagged + n) // (2 * n) / 100, 0) AS time_pct_api,
        coalesce(n, 0) AS occupancy_samples
    FROM present LEFT JOIN past USING (gpu_name, gpus)
)
SELECT * FROM latest
