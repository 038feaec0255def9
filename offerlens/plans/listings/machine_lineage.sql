-- The transitive closure of machines that share an offer, which suits small tables only.
WITH RECURSIVE listings AS (
    SELECT DISTINCT offer_id, machine_id FROM offers_raw WHERE offer_id <> 0 AND machine_id <> 0
),
links AS (
    SELECT DISTINCT a.machine_id AS source, b.machine_id AS target
    FROM listings AS a JOIN listings AS b USING (offer_id)
),
machines AS (
    SELECT machine_id AS relative, min(ts) AS first_ts, max(ts) AS last_ts
    FROM offers_raw WHERE machine_id <> 0 GROUP BY machine_id
),
reached AS (
    SELECT relative AS machine_id, relative FROM machines
    UNION
    SELECT machine_id, target FROM reached JOIN links ON source = relative
)
SELECT machine_id, min(relative) AS lineage_id, count(*) AS lineage_size,
    min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM reached JOIN machines USING (relative)
GROUP BY machine_id
