-- The exported slice of verified hosts' offers; empty text reads back as null.
SELECT ts, offer_id, machine_id, gpu_name,
    if(num_gpus > 10, '10x+', num_gpus || 'x') AS gpus,
    nullif(geolocation, '') AS geolocation, nullif(coalesce(type, 'any'), '') AS rental_type,
    dph_total_usd / num_gpus AS price_per_gpu, nullif(availability_state, '') AS availability_state
FROM offers_raw
WHERE verified = 1 AND deverified = 0 AND num_gpus IN (1, 2, 4, 8, 12)
    AND ts BETWEEN TIMESTAMPTZ '2026-04-29 00:00:00+00' AND TIMESTAMPTZ '2026-05-11 17:00:00+00'
    AND regexp_matches(translate(gpu_name, 'KORVELT', 'korvelt'), 'korvel|t90')
