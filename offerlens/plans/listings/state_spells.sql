-- Each offer's unbroken spells in one state.
WITH states AS (
    SELECT offer_id, ts, CASE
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
    SELECT offer_id, state, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY ts)
            - row_number() OVER (PARTITION BY offer_id, state ORDER BY ts) AS island
        FROM states
    )
    GROUP BY offer_id, state, island
)
SELECT offer_id, first_ts AS start_ts,
    coalesce(lead(first_ts) OVER in_time, last_ts + INTERVAL 360 SECONDS) AS end_ts,
    state, snapshots, lead(state) OVER in_time AS next_state
FROM islands
WINDOW in_time AS (PARTITION BY offer_id ORDER BY first_ts)
