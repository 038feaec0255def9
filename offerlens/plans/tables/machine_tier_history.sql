-- Each machine's periods in one host tier.
WITH tiers AS (
    SELECT machine_id, ts, CASE
        WHEN bool_or(deverified = 1) THEN 'deverified'
        WHEN bool_or(verified = 1 AND deverified = 0) THEN 'verified'
        WHEN bool_or(verified = 0 AND deverified = 0) THEN 'unverified'
        ELSE 'unknown'
    END AS host_tier
    FROM offers_raw
    WHERE machine_id <> 0
    GROUP BY machine_id, ts
),
islands AS (
    SELECT machine_id, host_tier, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY ts)
            - row_number() OVER (PARTITION BY machine_id, host_tier ORDER BY ts) AS island
        FROM tiers
    )
    GROUP BY machine_id, host_tier, island
)
SELECT machine_id, first_ts AS valid_from, lead(first_ts) OVER in_time AS valid_to, host_tier,
    lag(host_tier) OVER in_time AS previous_tier, snapshots
FROM islands
WINDOW in_time AS (PARTITION BY machine_id ORDER BY first_ts)
