-- Region and rental type of each raw offer.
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
    coalesce(
        if(f['geolocation'].truthy, f['geolocation'].label, NULL),
        if(f['country'].truthy, f['country'].label, NULL),
        if(f['region'].truthy, f['region'].label, NULL),
        nullif(concat_ws(
            ', ',
            if(f['city'].truthy, f['city'].label, NULL),
            if(f['country_code'].truthy, f['country_code'].label, NULL)
        ), '')
    ) AS geolocation,
    CASE
        WHEN f['type'].kind = 'VARCHAR' AND f['type'].truthy THEN f['type'].text
        WHEN f['interruptible'].kind = 'BOOLEAN' AND f['interruptible'].truthy THEN 'interruptible'
        WHEN f['preemptible'].kind = 'BOOLEAN' AND f['preemptible'].truthy THEN 'interruptible'
        WHEN 'BOOLEAN' IN (f['interruptible'].kind, f['preemptible'].kind) THEN 'on-demand'
    END AS type
FROM offers
