-- GPU share, memory, price and reliability of each raw offer.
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
    CASE
        WHEN f['gpu_frac'].truthy THEN f['gpu_frac'].amount
        WHEN f['gpu_fraction'].truthy THEN f['gpu_fraction'].amount
        ELSE 1
    END AS gpu_frac,
    list_transform(
        [coalesce(
            f['gpu_total_ram_gb'].amount, f['gpu_total_ram'].amount,
            f['gpu_ram'].amount, f['gpu_mem'].amount
        )],
        lambda m: CASE WHEN m > 1000000 THEN m / 1024 ** 3 WHEN m > 200 THEN m / 1024 ELSE m END
    )[1] AS gpu_total_ram_gb,
    CASE
        WHEN f['dph_total'].truthy THEN f['dph_total'].amount
        WHEN f['dollars_per_hour'].truthy THEN f['dollars_per_hour'].amount
        ELSE f['usd_per_hour'].amount
    END AS dph_total_usd,
    CASE
        WHEN f['reliability2'].truthy THEN f['reliability2'].amount
        ELSE f['reliability'].amount
    END AS reliability2
FROM offers
