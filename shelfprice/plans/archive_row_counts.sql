-- Rows and distinct products per retailer, folder date and category, and per
-- retailer; rows with a malformed path count under null date and category.
WITH raw_rows AS (
  SELECT 'alfa' AS retailer, file_path, cgid AS category, product_id FROM alfa_snapshot
  UNION ALL
  SELECT 'beta', file_path,
         CASE WHEN regexp_extract(file_path, '([^/]+)\.csv$', 1) LIKE 'beta-_%'
              THEN substr(regexp_extract(file_path, '([^/]+)\.csv$', 1), 6) END, product_id
  FROM beta_snapshot
  UNION ALL
  SELECT 'gama', file_path,
         nullif(regexp_extract(regexp_extract(file_path, '([^/]+)\.csv$', 1), '^(.+)_[0-9]{8}$', 1), ''), product_id
  FROM gama_snapshot
), keyed AS (
  SELECT retailer, product_id,
         regexp_matches(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$')
           AND regexp_extract(file_path, '^raw/([^/]+)/', 1) = retailer
           AND try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d') IS NOT NULL
           AND category IS NOT NULL AND category <> '' AS ok,
         file_path, category
  FROM raw_rows
), typed AS (
  SELECT retailer, product_id,
         CASE WHEN ok THEN try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d')::DATE END AS snapshot_date,
         CASE WHEN ok THEN category END AS category
  FROM keyed
)
SELECT 'category' AS level, retailer, snapshot_date, category, count(*) AS rows, count(DISTINCT product_id) AS products
FROM typed GROUP BY retailer, snapshot_date, category
UNION ALL
SELECT 'retailer', retailer, NULL, NULL, count(*), count(DISTINCT product_id)
FROM typed GROUP BY retailer
