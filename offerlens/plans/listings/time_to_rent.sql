-- Hours from first unrented to first rented sighting, up to 48.
WITH firsts AS (
    SELECT offer_id, min(gpu_name) AS gpu_name,
        min(ts) FILTER (rented = 0) AS ts_avail, min(ts) FILTER (rented = 1) AS ts_rented,
        (epoch(ts_rented) - epoch(ts_avail)) / 3600 AS hours
    FROM offers_raw
    GROUP BY offer_id
)
SELECT offer_id, ts_avail, ts_rented, hours AS hours_to_rent
FROM firsts
WHERE hours > 0 AND hours <= 48
