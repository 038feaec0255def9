-- The flagged percentage of each model's whole-GPU offers in the newest snapshot.
SELECT gpu_name, (2000 * count(*) FILTER (rented = 1) + count(*)) // (2 * count(*)) / 10 AS util_pct
FROM (SELECT * FROM offers_raw QUALIFY ts = max(ts) OVER ())
WHERE gpu_frac IS NULL OR gpu_frac >= 0.999
GROUP BY gpu_name
