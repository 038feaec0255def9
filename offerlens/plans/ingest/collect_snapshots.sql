-- The typed offers of all accepted polls.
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
),
accepted AS (
    SELECT poll_id FROM verdicts
    GROUP BY poll_id
    HAVING count(error) = 0
        AND list(source_state ORDER BY source_state) = ['available', 'rented', 'unavailable']
),
objects AS (
    SELECT [poll_id, response_no, offer_no] AS payload_id, ts, source_state, offer
    FROM unwrapped JOIN accepted USING (poll_id)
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
SELECT ts,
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
    END AS INTEGER), 0) AS num_gpus,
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
    END AS reliability2,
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
    END AS type,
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
