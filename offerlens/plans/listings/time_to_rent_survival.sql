-- The Kaplan-Meier share of offers rented within each horizon.
WITH listed AS (
    SELECT offer_id, min(gpu_name) AS gpu_name, max(epoch(ts)) AS last_seen,
        min(epoch(ts)) FILTER (availability_state = 'available') AS start
    FROM offers_raw
    WHERE offer_id <> 0
    GROUP BY offer_id
    HAVING start IS NOT NULL
),
rentals AS (
    SELECT offer_id, min(epoch(ts)) AS rented_at
    FROM offers_raw JOIN listed USING (offer_id)
    WHERE availability_state = 'rented' AND epoch(ts) > start
    GROUP BY offer_id
),
waits AS (
    SELECT gpu_name, rented_at IS NOT NULL AS event,
        (coalesce(rented_at, last_seen) - start) / 3600 AS hours
    FROM listed LEFT JOIN rentals USING (offer_id)
),
-- Tied events leave one by one, before those censored at the same time. The product is the same.
queued AS (
    SELECT *, row_number() OVER (PARTITION BY gpu_name ORDER BY hours DESC, event) AS remaining
    FROM waits
)
SELECT gpu_name, horizon_hours, count(*) AS offers,
    count(*) FILTER (hours >= horizon_hours) AS at_risk,
    count(*) FILTER (event AND hours <= horizon_hours) AS rented_offers,
    1 - product(if(event AND hours <= horizon_hours, 1 - 1 / remaining, 1)) AS rented_share
FROM (SELECT *, unnest([1, 2, 4, 8, 12, 24, 48]) AS horizon_hours FROM queued)
GROUP BY gpu_name, horizon_hours
