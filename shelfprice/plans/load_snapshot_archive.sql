-- Typed archive rows with store, folder date and category from the file path;
-- beta price text parsed (remove €, keep text before '/', strip white space,
-- decimal comma when a comma remains, plain numbers only).
WITH raw_rows AS (
  SELECT 'alfa' AS retailer, file_path, cgid AS category, product_id, product_name,
         CASE WHEN product_id IS NOT NULL THEN price END AS price, NULL::VARCHAR AS price_text,
         try_strptime(tracking_date, '%Y-%m-%d')::DATE AS row_date
  FROM alfa_snapshot
  UNION ALL
  SELECT 'beta', file_path,
         CASE WHEN regexp_extract(file_path, '([^/]+)\.csv$', 1) LIKE 'beta-_%'
              THEN substr(regexp_extract(file_path, '([^/]+)\.csv$', 1), 6) END,
         product_id, product_name, NULL, product_price,
         try_strptime(timestamp, '%Y%m%d_%H%M%S')::DATE
  FROM beta_snapshot
  UNION ALL
  SELECT 'gama', file_path,
         nullif(regexp_extract(regexp_extract(file_path, '([^/]+)\.csv$', 1), '^(.+)_[0-9]{8}$', 1), ''),
         product_id, product_name, product_price, NULL, try_strptime(timestamp, '%Y%m%d')::DATE
  FROM gama_snapshot
), stripped AS (
  SELECT *, regexp_replace(split_part(replace(price_text, '€', ''), '/', 1),
              '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS t1
  FROM raw_rows
), normalised AS (
  SELECT *, CASE WHEN contains(t1, ',') THEN replace(replace(t1, '.', ''), ',', '.') ELSE t1 END AS t2
  FROM stripped
)
SELECT retailer,
       CAST(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$', 2) AS BIGINT) AS store_id,
       try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$', 3), '%Y%m%d')::DATE AS snapshot_date,
       category, product_id, product_name,
       CASE WHEN retailer = 'beta'
            THEN CASE WHEN regexp_matches(t2, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t2 AS DOUBLE) END
            ELSE price END AS price,
       row_date
FROM normalised
WHERE regexp_matches(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$')
  AND regexp_extract(file_path, '^raw/([^/]+)/', 1) = retailer
  AND try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d') IS NOT NULL
  AND category IS NOT NULL AND category <> ''
