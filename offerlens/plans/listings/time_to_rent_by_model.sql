-- Time to rent per model, with the offers that it leaves out.
WITH firsts AS (
    SELECT offer_id, min(gpu_name) AS gpu_name,
        min(ts) FILTER (rented = 0) AS ts_avail, min(ts) FILTER (rented = 1) AS ts_rented,
        (epoch(ts_rented) - epoch(ts_avail)) / 3600 AS hours
    FROM offers_raw
    GROUP BY offer_id
)
SELECT gpu_name, count(*) AS offers,
    count(*) FILTER (ts_rented IS NULL) AS never_rented,
    count(ts_rented) FILTER (ts_avail IS NULL OR hours <= 0) AS rented_first,
    count(in_time) AS rented_in_time,
    count(*) FILTER (hours > 48) AS rented_later,
    avg(in_time) AS avg_hours, median(in_time) AS median_hours,
    quantile_cont(in_time, 0.9) AS p90_hours
FROM (SELECT *, if(hours > 0 AND hours <= 48, hours, NULL) AS in_time FROM firsts)
GROUP BY gpu_name
