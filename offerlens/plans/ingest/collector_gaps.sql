-- Pauses of more than an hour between snapshots, and the offers on both sides.
WITH gaps AS (
    SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end,
        CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds,
        lag(n) OVER (ORDER BY ts) AS rows_before, n AS rows_after,
        len(list_intersect(ids, lag(ids) OVER (ORDER BY ts))) AS bridged_offers
    FROM (
        SELECT ts, count(*) AS n, coalesce(list(offer_id) FILTER (offer_id <> 0), []) AS ids
        FROM offers_raw GROUP BY ts
    )
)
SELECT * FROM gaps WHERE gap_seconds > 3600
