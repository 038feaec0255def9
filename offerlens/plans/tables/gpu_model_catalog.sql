-- Each spelling of a GPU model with the model's canonical spelling, and the supply of both.
WITH keyed AS (
    SELECT *, trim(regexp_replace(
        translate(gpu_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\s\pZ\x0B\x85_]+', ' ', 'g'
    )) AS model_key
    FROM offers_raw
),
spellings AS (
    SELECT gpu_name, model_key, count(*) AS row_count,
        count(DISTINCT nullif(machine_id, 0)) AS machines
    FROM keyed WHERE model_key <> '' GROUP BY ALL
),
models AS (
    SELECT model_key, count(DISTINCT nullif(machine_id, 0)) AS model_machines,
        avg(CASE availability_state WHEN 'rented' THEN 1 WHEN 'available' THEN 0 END)
            AS model_occupancy
    FROM keyed GROUP BY model_key
)
SELECT gpu_name, model_key,
    first_value(gpu_name) OVER (
        PARTITION BY model_key ORDER BY machines DESC, row_count DESC, gpu_name
    ) AS canonical_name,
    row_count, machines, model_machines, model_occupancy
FROM spellings JOIN models USING (model_key)
