-- The JSON objects in each valid response's offer list. The spelling of `offer` may differ from
-- the query's; its value does not.
WITH responses AS (
    SELECT poll_id, ts, CAST(generate_subscripts(responses, 1) AS INTEGER) AS response_no,
        unnest(responses, recursive := true)
    FROM (SELECT DISTINCT * FROM polls)
),
parsed AS (
    SELECT *, try_cast(body AS JSON) AS doc,
        list_filter(json_keys(doc), lambda k: json_type(doc, '/' || k) = 'ARRAY') AS list_keys
    FROM responses
),
verdicts AS (
    SELECT *, CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_status'
        WHEN coalesce(content_type, '') NOT ILIKE '%json%' THEN 'content_type'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN len(list_keys) = 0 THEN 'no_offer_list'
    END AS error
    FROM parsed
),
lists AS (
    SELECT *,
        list_filter(
            ['offers', 'matches', 'data', 'result'],
            lambda k: CAST(doc -> k AS VARCHAR)
                NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
        )[1] AS preferred,
        if(list_contains(list_keys, preferred), preferred, list_keys[1]) AS list_key,
        json_extract(doc -> ('/' || list_key), '$[*]') AS elements
    FROM verdicts
    WHERE error IS NULL
),
unwrapped AS (
    SELECT * FROM (
        SELECT poll_id, response_no, CAST(generate_subscripts(elements, 1) AS INTEGER) AS offer_no,
            ts, source_state, list_key, unnest(elements) AS offer
        FROM lists
    )
    WHERE json_type(offer) = 'OBJECT'
)
SELECT * EXCLUDE (offer), CAST(len(json_keys(offer)) AS INTEGER) AS field_count,
    CAST(offer AS VARCHAR) AS offer
FROM unwrapped
