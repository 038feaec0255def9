-- The first check that each search response fails.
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
)
SELECT poll_id, response_no, ts, source_state, status, error FROM verdicts
