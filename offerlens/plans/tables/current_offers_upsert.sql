-- Each identified offer's last row in the history or the delivery.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY offer_id
        ORDER BY ts,
            coalesce(list_position(['available', 'rented', 'unavailable'], availability_state), 4),
            machine_id, gpu_name NULLS FIRST, num_gpus NULLS FIRST, gpu_frac NULLS FIRST,
            gpu_total_ram_gb NULLS FIRST, dph_total_usd NULLS FIRST, reliability2 NULLS FIRST,
            geolocation NULLS FIRST, type NULLS FIRST, rentable NULLS FIRST, rented NULLS FIRST,
            verified NULLS FIRST, deverified NULLS FIRST, availability_state NULLS FIRST
    ) AS row_no
    FROM (SELECT * FROM offers_raw UNION ALL SELECT * FROM offers_incoming)
)
SELECT * EXCLUDE (row_no), min(ts) OVER (PARTITION BY offer_id) AS first_seen_ts
FROM numbered
WHERE offer_id <> 0
QUALIFY row_no = max(row_no) OVER (PARTITION BY offer_id)
