-- Utilisation and price percentiles per day, model, region and rental type.
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, gpu_name, geolocation,
    coalesce(type, 'any') AS type,
    count(if(rented = 1, 1, NULL)) AS rented_offers,
    count(if(rented = 0, 1, NULL)) AS available_offers,
    (20000 * rented_offers + count(*)) // (2 * count(*)) / 100 AS utilization_pct,
    quantile_cont(paid, 0.5) AS median_price_rented,
    quantile_cont(asked, 0.5) AS median_price_avail,
    quantile_cont(asked, 0.1) AS p10_price_avail,
    quantile_cont(asked, 0.9) AS p90_price_avail
FROM (
    SELECT *, if(rented = 1, dph_total_usd, NULL) AS paid,
        if(rented = 0, dph_total_usd, NULL) AS asked
    FROM offers_raw
)
GROUP BY 1, 2, 3, 4
