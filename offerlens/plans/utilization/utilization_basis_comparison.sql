-- The three definitions of utilisation per day and model.
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, gpu_name, count(*) AS row_count,
    avg(if(rentable = 0, 1, 0)) AS util_assumed,
    avg(if(rented = 1, 1, 0)) AS util_api,
    avg(CASE availability_state WHEN 'rented' THEN 1 WHEN 'available' THEN 0 END) AS util_state,
    count(*) FILTER (rentable = 0 AND availability_state IS DISTINCT FROM 'rented')
        AS assumed_not_rented,
    count(*) FILTER (availability_state = 'rented' AND rented IS DISTINCT FROM 1)
        AS rented_not_flagged
FROM offers_raw
GROUP BY date, gpu_name
