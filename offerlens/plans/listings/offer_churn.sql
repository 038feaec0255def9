-- Listings that appear, return and vanish between snapshots.
WITH calendar AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS n FROM (SELECT DISTINCT ts FROM offers_raw)
),
seen AS (
    SELECT offer_id, n, min(n) OVER (PARTITION BY offer_id) AS first_n,
        max(n) OVER (PARTITION BY offer_id) AS last_n
    FROM (SELECT DISTINCT offer_id, ts FROM offers_raw WHERE offer_id <> 0) JOIN calendar USING (ts)
),
compared AS (
    SELECT coalesce(here.n, earlier.n + 1) AS n, here.first_n, earlier.last_n,
        here.n IS NOT NULL AS is_here, earlier.n IS NOT NULL AS was_here
    FROM seen AS here
    FULL JOIN seen AS earlier ON earlier.offer_id = here.offer_id AND earlier.n + 1 = here.n
)
SELECT ts, count(*) FILTER (is_here) AS listed,
    count(*) FILTER (first_n = n) AS new_offers,
    count(*) FILTER (first_n < n AND NOT was_here) AS returned_offers,
    count(*) FILTER (NOT is_here) AS vanished_offers,
    count(*) FILTER (last_n < n) AS gone_offers
FROM calendar LEFT JOIN compared USING (n)
GROUP BY ts
