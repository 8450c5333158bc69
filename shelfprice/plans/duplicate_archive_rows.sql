-- Distinct archive rows (all columns equal, nulls equal) occurring two or more times.
SELECT 'alfa' AS retailer, file_path, product_id, copies
FROM (SELECT *, count(*) AS copies FROM alfa_snapshot GROUP BY ALL) WHERE copies >= 2
UNION ALL
SELECT 'beta', file_path, product_id, copies
FROM (SELECT *, count(*) AS copies FROM beta_snapshot GROUP BY ALL) WHERE copies >= 2
UNION ALL
SELECT 'gama', file_path, product_id, copies
FROM (SELECT *, count(*) AS copies FROM gama_snapshot GROUP BY ALL) WHERE copies >= 2
