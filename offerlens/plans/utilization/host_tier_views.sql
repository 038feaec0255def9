-- Size and occupancy of the four host tiers.
WITH tiered AS (
    SELECT 'all' AS host_tier, * FROM offers_raw
    UNION ALL SELECT 'verified', * FROM offers_raw WHERE verified = 1 AND deverified = 0
    UNION ALL SELECT 'deverified', * FROM offers_raw WHERE deverified = 1
    UNION ALL SELECT 'unverified', * FROM offers_raw WHERE verified = 0 AND deverified = 0
)
SELECT host_tier, count(ts) AS row_count,
    row_count / (SELECT nullif(count(*), 0) FROM offers_raw) AS row_share,
    count(DISTINCT offer_id) AS offers, count(DISTINCT machine_id) AS machines,
    count(*) FILTER (availability_state = 'rented') AS rented_count,
    count(*) FILTER (availability_state = 'available') AS available_count,
    rented_count / nullif(rented_count + available_count, 0) AS occupancy
FROM (SELECT unnest(['all', 'verified', 'deverified', 'unverified']) AS host_tier)
LEFT JOIN tiered USING (host_tier)
GROUP BY host_tier
