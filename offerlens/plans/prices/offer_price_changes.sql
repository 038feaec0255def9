-- Every change in an offer's lowest positive price.
WITH prices AS (
    SELECT offer_id, ts, min(dph_total_usd) AS price
    FROM offers_raw
    WHERE offer_id <> 0 AND dph_total_usd > 0
    GROUP BY offer_id, ts
),
changes AS (
    SELECT offer_id, ts, lag(ts) OVER in_time AS prev_ts, lag(price) OVER in_time AS old_price,
        price AS new_price, min(ts) OVER in_time AS first_ts
    FROM prices
    WINDOW in_time AS (PARTITION BY offer_id ORDER BY ts)
    QUALIFY new_price <> old_price
)
SELECT * EXCLUDE (first_ts), new_price / old_price AS price_ratio,
    (epoch(ts) - epoch(coalesce(lag(ts) OVER (PARTITION BY offer_id ORDER BY ts), first_ts))) / 3600
        AS held_hours
FROM changes
