-- Every snapshot after appending the delivery, and what the delivery did to it.
WITH added AS (SELECT * FROM offers_incoming WHERE ts NOT IN (SELECT ts FROM offers_raw)),
grown AS (SELECT * FROM offers_raw UNION ALL SELECT * FROM added),
delivered AS (SELECT ts, count(*) AS n FROM offers_incoming GROUP BY ts)
SELECT ts,
    CASE WHEN ts IN (SELECT ts FROM added) THEN 'appended'
        WHEN n > 0 THEN 'replayed' ELSE 'untouched' END AS action,
    count(*) AS total_rows, count(DISTINCT offer_id) AS offers,
    count(*) FILTER (availability_state = 'rented') AS rented_rows,
    if(ts IN (SELECT ts FROM added), 0, coalesce(n, 0)) AS skipped_rows
FROM grown LEFT JOIN delivered USING (ts)
GROUP BY ts, n
