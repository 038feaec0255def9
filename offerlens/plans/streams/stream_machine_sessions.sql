-- Each machine's stretches on the market without a pause of over an hour.
WITH online AS (
    SELECT * FROM offers_raw WHERE machine_id <> 0 AND availability_state IN ('available', 'rented')
),
starts AS (
    SELECT machine_id, ts AS first_ts
    FROM (SELECT DISTINCT machine_id, ts FROM online)
    QUALIFY coalesce(
        epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY machine_id ORDER BY ts) > 3600, true
    )
)
SELECT online.machine_id, first_ts, max(ts) AS last_ts, count(*) AS row_count,
    count(*) FILTER (availability_state = 'rented') AS rented_count
FROM online
ASOF JOIN starts ON online.machine_id = starts.machine_id AND ts >= first_ts
GROUP BY ALL
