-- Every rented spell that directly follows an available one.
WITH states AS (
    SELECT offer_id, ts, min(dph_total_usd) AS price, CASE
        WHEN bool_or(availability_state = 'unavailable') THEN 'unavailable'
        WHEN bool_or(availability_state = 'rented') THEN 'rented'
        WHEN bool_or(availability_state = 'available') THEN 'available'
        ELSE 'unknown'
    END AS state
    FROM offers_raw
    WHERE offer_id <> 0
    GROUP BY offer_id, ts
),
islands AS (
    SELECT offer_id, state, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS snapshots,
        last(price ORDER BY ts) AS last_price
    FROM (
        SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY ts)
            - row_number() OVER (PARTITION BY offer_id, state ORDER BY ts) AS island
        FROM states
    )
    GROUP BY offer_id, state, island
),
rentals AS (
    SELECT offer_id, first_ts AS rented_ts, lag(first_ts) OVER in_time AS available_ts,
        lag(last_price) OVER in_time AS asking_price, lead(first_ts) OVER in_time AS end_ts
    FROM islands
    WINDOW in_time AS (PARTITION BY offer_id ORDER BY first_ts)
    QUALIFY state = 'rented' AND lag(state) OVER in_time = 'available'
)
SELECT offer_id, rented_ts, available_ts,
    CAST(row_number() OVER (PARTITION BY offer_id ORDER BY rented_ts) AS INTEGER) AS rental_no,
    (epoch(rented_ts) - epoch(available_ts)) / 3600 AS wait_hours, asking_price,
    (epoch(end_ts) - epoch(rented_ts)) / 3600 AS rental_hours
FROM rentals
