-- Rental flags, verification and state of each raw offer.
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
    SELECT payload_id, ts, f,
        lower(regexp_replace(source_state, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'))
            AS search
    FROM objects
    LEFT JOIN (
        SELECT payload_id, map_from_entries(list((key, fields))) AS f
        FROM fields GROUP BY payload_id
    ) USING (payload_id)
)
SELECT payload_id,
    f['rentable'].flag AS rentable,
    CASE
        WHEN search = 'rented' THEN 1
        WHEN search IN ('available', 'unavailable') THEN 0
        ELSE f['rented'].flag
    END AS rented,
    coalesce(CASE
        WHEN f['verification'].word = 'verified' THEN 1
        WHEN f['verification'].word = 'deverified' THEN 0
        WHEN f['verified'].kind <> 'NULL' THEN f['verified'].flag
        ELSE f['is_verified'].flag
    END, 0) AS verified,
    coalesce(CASE
        WHEN f['is_vm_deverified'].kind = 'BOOLEAN' AND f['is_vm_deverified'].truthy THEN 1
        WHEN f['verification'].word = 'verified' THEN 0
        WHEN f['verification'].word = 'deverified' THEN 1
        ELSE f['deverified'].flag
    END, 0) AS deverified,
    CASE
        WHEN search IN ('available', 'rented', 'unavailable') THEN search
        WHEN rentable = 1 AND rented = 0 THEN 'available'
        WHEN rented = 1 THEN 'rented'
        WHEN rentable = 0 AND rented = 0 THEN 'unavailable'
        ELSE 'unknown'
    END AS availability_state
FROM offers
