-- The newest snapshot by model, rental type and verification.
WITH labelled AS (
    SELECT gpu_name, coalesce(type, 'any') AS type, rented,
        if(verified = 1, 'verified', if(deverified = 1, 'deverified', 'unverified'))
            AS verification_status,
        CAST(dph_total_usd AS DECIMAL(30, 14)) AS exact_price
    FROM offers_raw
    QUALIFY ts = max(ts) OVER ()
),
groups AS (
    SELECT gpu_name, type, verification_status,
        count(*) FILTER (rented = 1) AS rented_offers,
        count(*) FILTER (rented = 0) AS available_offers,
        (2000 * rented_offers + count(*)) // (2 * count(*)) / 10 AS utilization_pct,
        CAST(round(
            CAST(sum(exact_price) FILTER (rented = 1) / count(exact_price) FILTER (rented = 1)
                AS DECIMAL(30, 12)),
            3
        ) AS DOUBLE) AS avg_price_rented,
        CAST(round(
            CAST(sum(exact_price) FILTER (rented = 0) / count(exact_price) FILTER (rented = 0)
                AS DECIMAL(30, 12)),
            3
        ) AS DOUBLE) AS avg_price_available
    FROM labelled
    GROUP BY gpu_name, type, verification_status
)
SELECT * FROM groups
