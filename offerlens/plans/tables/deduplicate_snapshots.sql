-- Each identified offer's last row in each snapshot.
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
    FROM offers_raw
),
versions AS (
    SELECT ts, offer_id, count(*) > 1 AS conflicting
    FROM (SELECT DISTINCT * FROM offers_raw)
    GROUP BY ts, offer_id
)
SELECT numbered.* EXCLUDE (row_no), count(*) OVER same_key AS source_rows, conflicting
FROM numbered JOIN versions USING (ts, offer_id)
WHERE offer_id <> 0
WINDOW same_key AS (PARTITION BY ts, offer_id)
QUALIFY row_no = max(row_no) OVER same_key
