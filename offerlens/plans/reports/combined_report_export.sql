-- The records of both exported reports, numbered in file order.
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
),
sized AS (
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
SELECT 'occupancy' AS report,
    row_number() OVER (ORDER BY assumed_rented_pct DESC, assumed_rented_hours DESC, offer_id)
        AS record_no,
    offer_id, nullif(gpu_name, '') AS gpu_name, NULL AS gpus, samples,
    assumed_rented_pct AS assumed_pct
FROM occupancy
UNION ALL
SELECT 'latest', row_number() OVER (ORDER BY util_rank, gpu_name NULLS FIRST, gpus),
    NULL, nullif(gpu_name, ''), gpus, offers_total, util_pct_assumed
FROM latest
