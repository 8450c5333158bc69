-- Chained price index per source and category: 100 on the first date, each
-- link the geometric mean of price ratios of (store, product) pairs priced on
-- two consecutive dates of the group (1 when none match).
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
items AS (
  SELECT source, category, store_id, product_id, snapshot_date, min(listed_price) AS price
  FROM typed WHERE well_formed AND listed_price > 0 AND product_id IS NOT NULL
  GROUP BY ALL
), dates AS (
  SELECT source, category, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY source, category ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT source, category, snapshot_date FROM items)
), links AS (
  SELECT d.source, d.category, d.snapshot_date, avg(ln(c.price / p.price)) AS log_link, count(*) AS pairs
  FROM dates d
  JOIN items c ON c.source = d.source AND c.category = d.category AND c.snapshot_date = d.snapshot_date
  JOIN items p ON p.source = d.source AND p.category = d.category AND p.snapshot_date = d.prev_date
              AND p.store_id = c.store_id AND p.product_id = c.product_id
  GROUP BY ALL
)
SELECT d.source, d.category, d.snapshot_date,
       100 * exp(sum(coalesce(l.log_link, 0)) OVER (PARTITION BY d.source, d.category ORDER BY d.snapshot_date
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index,
       CAST(coalesce(l.pairs, 0) AS BIGINT) AS pairs
FROM dates d LEFT JOIN links l USING (source, category, snapshot_date)
