-- Each archive listing's row count against the listing's previous archive day.
WITH listings AS (
  SELECT retailer, store_id, category, snapshot_date, count(*) AS rows FROM (
    SELECT 'alfa' AS retailer, file_path, cgid AS category FROM alfa_snapshot
    UNION ALL
    SELECT 'beta', file_path,
           CASE WHEN regexp_extract(file_path, '([^/]+)\.csv$', 1) LIKE 'beta-_%'
                THEN substr(regexp_extract(file_path, '([^/]+)\.csv$', 1), 6) END
    FROM beta_snapshot
    UNION ALL
    SELECT 'gama', file_path,
           nullif(regexp_extract(regexp_extract(file_path, '([^/]+)\.csv$', 1), '^(.+)_[0-9]{8}$', 1), '')
    FROM gama_snapshot
  ) r, LATERAL (SELECT
      CAST(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 2) AS BIGINT) AS store_id,
      try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d')::DATE AS snapshot_date)
  WHERE regexp_matches(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$')
    AND regexp_extract(file_path, '^raw/([^/]+)/', 1) = retailer
    AND category IS NOT NULL AND category <> '' AND snapshot_date IS NOT NULL
  GROUP BY ALL
)
SELECT retailer, store_id, category, snapshot_date, rows,
       lag(snapshot_date) OVER w AS prev_date, lag(rows) OVER w AS prev_rows,
       rows / lag(rows) OVER w AS ratio, rows / lag(rows) OVER w < 0.5 AS shrunk
FROM listings
WINDOW w AS (PARTITION BY retailer, store_id, category ORDER BY snapshot_date)
