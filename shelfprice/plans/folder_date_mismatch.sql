-- Archive files holding rows whose own date differs from the folder date.
WITH dated AS (
  SELECT 'alfa' AS retailer, file_path, cgid AS category, try_strptime(tracking_date, '%Y-%m-%d')::DATE AS row_date FROM alfa_snapshot
  UNION ALL
  SELECT 'beta', file_path,
         CASE WHEN regexp_extract(file_path, '([^/]+)\.csv$', 1) LIKE 'beta-_%'
              THEN substr(regexp_extract(file_path, '([^/]+)\.csv$', 1), 6) END,
         try_strptime(timestamp, '%Y%m%d_%H%M%S')::DATE FROM beta_snapshot
  UNION ALL
  SELECT 'gama', file_path,
         nullif(regexp_extract(regexp_extract(file_path, '([^/]+)\.csv$', 1), '^(.+)_[0-9]{8}$', 1), ''),
         try_strptime(timestamp, '%Y%m%d')::DATE FROM gama_snapshot
), typed AS (
  SELECT retailer, file_path, row_date,
         try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d')::DATE AS folder_date
  FROM dated
  WHERE regexp_matches(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$')
    AND regexp_extract(file_path, '^raw/([^/]+)/', 1) = retailer
    AND category IS NOT NULL AND category <> ''
)
SELECT retailer, file_path, any_value(folder_date) AS folder_date, min(row_date) AS row_date, count(*) AS rows
FROM typed
WHERE folder_date IS NOT NULL AND row_date IS NOT NULL AND row_date <> folder_date
GROUP BY retailer, file_path
