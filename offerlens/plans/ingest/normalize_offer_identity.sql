-- The offer, machine, model and GPU count of each raw offer.
WITH objects AS (
    SELECT * FROM (SELECT * REPLACE (try_cast(offer AS JSON) AS offer) FROM offer_payloads)
    WHERE json_type(offer) = 'OBJECT'
),
fields AS (
    SELECT payload_id, key, json_type(value) AS kind, value ->> '$' AS text,
        CAST(value AS VARCHAR) NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
            AS truthy,
        lower(regexp_replace(text, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS word,
        CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN text END AS label,
        CASE
            WHEN kind = 'BOOLEAN' THEN CAST(text = 'true' AS DOUBLE)
            WHEN regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                THEN try_cast(word AS DOUBLE)
        END AS amount,
        CASE
            WHEN regexp_full_match(word, '[+-]?\d+') THEN try_cast(word AS BIGINT)
            WHEN kind <> 'VARCHAR' THEN try_cast(trunc(amount) AS BIGINT)
        END AS whole,
        CASE
            WHEN kind <> 'VARCHAR' THEN CAST(trunc(amount) <> 0 AS INTEGER)
            WHEN word IN ('1', 'true', 'yes', 'y', 'on') THEN 1
            WHEN word IN ('0', 'false', 'no', 'n', 'off') THEN 0
        END AS flag
    FROM (
        SELECT payload_id, unnest(json_keys(offer)) AS key, unnest(offer -> '$.*') AS value
        FROM objects
    )
),
offers AS (
    SELECT payload_id, f
    FROM objects
    LEFT JOIN (
        SELECT payload_id, map_from_entries(list((key, fields))) AS f
        FROM fields GROUP BY payload_id
    ) USING (payload_id)
)
SELECT payload_id,
    coalesce(CASE
        WHEN f['id'].truthy THEN f['id'].whole
        ELSE f['offer_id'].whole
    END, 0) AS offer_id,
    coalesce(CASE
        WHEN f['machine_id'].truthy THEN f['machine_id'].whole
        WHEN f['machine'].truthy THEN f['machine'].whole
        ELSE f['machineID'].whole
    END, 0) AS machine_id,
    CASE
        WHEN f['gpu_name'].truthy THEN f['gpu_name'].label
        WHEN f['gpu_name_short'].truthy THEN f['gpu_name_short'].label
        ELSE f['gpu'].label
    END AS gpu_name,
    coalesce(try_cast(CASE
        WHEN f['num_gpus'].truthy THEN f['num_gpus'].whole
        WHEN f['numgpus'].truthy THEN f['numgpus'].whole
        WHEN f['gpus'].truthy THEN f['gpus'].whole
        ELSE 1
    END AS INTEGER), 0) AS num_gpus
FROM offers
