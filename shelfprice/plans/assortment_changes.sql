-- Archive rows typed as in the archive loader (path-derived keys, parsed
-- beta price text), with pack sizes by the default rules where needed.
WITH raw_rows AS (
  SELECT 'alfa' AS retailer, file_path, cgid AS category, product_id, product_name, brand,
         CASE WHEN product_id IS NOT NULL THEN price END AS price, NULL::VARCHAR AS price_text,
         price AS raw_price, tracking_date AS stamp, try_strptime(tracking_date, '%Y-%m-%d')::DATE AS row_date
  FROM alfa_snapshot
  UNION ALL
  SELECT 'beta', file_path,
         CASE WHEN regexp_extract(file_path, '([^/]+)\.csv$', 1) LIKE 'beta-_%'
              THEN substr(regexp_extract(file_path, '([^/]+)\.csv$', 1), 6) END,
         product_id, product_name, NULL, NULL, product_price, NULL, timestamp,
         try_strptime(timestamp, '%Y%m%d_%H%M%S')::DATE
  FROM beta_snapshot
  UNION ALL
  SELECT 'gama', file_path,
         nullif(regexp_extract(regexp_extract(file_path, '([^/]+)\.csv$', 1), '^(.+)_[0-9]{8}$', 1), ''),
         product_id, product_name, NULL, product_price, NULL, product_price, timestamp,
         try_strptime(timestamp, '%Y%m%d')::DATE
  FROM gama_snapshot
), stripped AS (
  SELECT *, regexp_replace(split_part(replace(price_text, '€', ''), '/', 1), '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS t1
  FROM raw_rows
), typed AS (
  SELECT *,
         CASE WHEN retailer = 'beta'
              THEN CASE WHEN regexp_matches(t2, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t2 AS DOUBLE) END
              ELSE price END AS listed_price,
         regexp_matches(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$')
           AND regexp_extract(file_path, '^raw/([^/]+)/', 1) = retailer
           AND try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$', 3), '%Y%m%d') IS NOT NULL
           AND category IS NOT NULL AND category <> '' AS well_formed,
         CAST(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$', 2) AS BIGINT) AS store_id,
         try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$', 3), '%Y%m%d')::DATE AS snapshot_date,
         CASE retailer WHEN 'alfa' THEN 'Alfa' WHEN 'beta' THEN 'Beta Market' ELSE 'Gama' END AS source
  FROM (SELECT *, CASE WHEN contains(t1, ',') THEN replace(replace(t1, '.', ''), ',', '.') ELSE t1 END AS t2 FROM stripped)
),
present AS (
  SELECT DISTINCT retailer, store_id, category, snapshot_date, product_id FROM typed
  WHERE well_formed AND product_id IS NOT NULL AND product_id <> ''
), days AS (
  SELECT retailer, store_id, category, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY retailer, store_id, category ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT retailer, store_id, category, snapshot_date FROM present)
)
SELECT d.retailer, d.store_id, d.category, d.snapshot_date, d.prev_date, c.product_id, 'added' AS change
FROM days d JOIN present c USING (retailer, store_id, category, snapshot_date)
WHERE d.prev_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM present p WHERE p.retailer = d.retailer AND p.store_id = d.store_id AND p.category = d.category
    AND p.snapshot_date = d.prev_date AND p.product_id = c.product_id)
UNION ALL
SELECT d.retailer, d.store_id, d.category, d.snapshot_date, d.prev_date, p.product_id, 'removed'
FROM days d JOIN present p ON p.retailer = d.retailer AND p.store_id = d.store_id AND p.category = d.category
  AND p.snapshot_date = d.prev_date
WHERE NOT EXISTS (
  SELECT 1 FROM present c WHERE c.retailer = d.retailer AND c.store_id = d.store_id AND c.category = d.category
    AND c.snapshot_date = d.snapshot_date AND c.product_id = p.product_id)
