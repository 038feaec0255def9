-- Responses per hour and search by their outcome.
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
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, source_state,
    count(*) AS responses,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS http_failures,
    count(*) FILTER (status = 200 AND error IS NOT NULL) AS malformed,
    count(*) FILTER (error IS NULL) AS valid_responses,
    count(error) / count(*) AS failure_rate
FROM verdicts
GROUP BY hour_start, source_state
