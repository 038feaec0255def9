-- The current table and the old rows whose time is readable.
WITH old AS (
    SELECT * REPLACE (regexp_replace(ts, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS ts)
    FROM offers_legacy
),
dated AS (
    SELECT * REPLACE (try_cast(
        CASE length(ts) WHEN 10 THEN ts || 'T00:00:00Z' WHEN 19 THEN ts || 'Z' ELSE ts END
        AS TIMESTAMPTZ
    ) AS ts)
    FROM old
    WHERE regexp_full_match(
        ts, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    )
)
SELECT * FROM offers_raw
UNION ALL BY NAME
SELECT * FROM dated WHERE ts IS NOT NULL
