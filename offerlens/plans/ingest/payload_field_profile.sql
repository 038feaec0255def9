-- Raw offers per top-level key and JSON type.
WITH objects AS (
    SELECT * FROM (SELECT ts, try_cast(offer AS JSON) AS offer FROM offer_payloads)
    WHERE json_type(offer) = 'OBJECT'
),
fields AS (
    SELECT ts, unnest(json_keys(offer)) AS field_name, unnest(json_type(offer, '$.*')) AS kind
    FROM objects
)
SELECT field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS payloads,
    count(*) / (SELECT count(*) FROM objects) AS payload_share,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM fields
GROUP BY 1, 2
