-- A chained index of the geometric mean of offers' own price changes.
WITH prices AS (
    SELECT gpu_name, CAST(timezone('UTC', ts) AS DATE) AS date, offer_id,
        avg(dph_total_usd) AS price,
        dense_rank() OVER (PARTITION BY gpu_name ORDER BY date) AS day_no
    FROM offers_raw
    WHERE offer_id <> 0 AND gpu_name IS NOT NULL AND dph_total_usd > 0
    GROUP BY gpu_name, date, offer_id
),
days AS (
    SELECT today.gpu_name, today.date, count(*) AS offers, count(base.price) AS matched_offers,
        coalesce(geomean(today.price / base.price), 1) AS day_factor
    FROM prices AS today
    LEFT JOIN prices AS base ON base.gpu_name = today.gpu_name AND base.offer_id = today.offer_id
        AND base.day_no = today.day_no - 1
    GROUP BY today.gpu_name, today.date
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY gpu_name ORDER BY date) AS price_index
FROM days
