-- Polls without exactly one valid response to each of the three searches.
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
accepted AS (
    SELECT poll_id FROM verdicts
    GROUP BY poll_id
    HAVING count(error) = 0
        AND list(source_state ORDER BY source_state) = ['available', 'rented', 'unavailable']
)
SELECT poll_id, ts,
    coalesce(first(error ORDER BY response_no) FILTER (error IS NOT NULL), 'incomplete') AS reason,
    first(source_state ORDER BY response_no) FILTER (error IS NOT NULL) AS failed_state,
    CAST(count(response_no) - count(error) AS INTEGER) AS valid_responses
FROM (SELECT DISTINCT poll_id, ts FROM polls)
LEFT JOIN verdicts USING (poll_id, ts)
WHERE poll_id NOT IN (FROM accepted)
GROUP BY poll_id, ts
