-- Per source and folder date: count, mean, sample deviation, min, exact
-- interpolated quartiles and max of the price read from price text (alfa's
-- per-unit text, beta's listed text, gama's number).
WITH raw_rows AS (
  SELECT 'Alfa' AS source, file_path, price_per_unit AS price_text, NULL::DOUBLE AS num,
         regexp_extract(file_path, '^raw/([^/]+)/', 1) = 'alfa' AS retailer_ok, cgid AS category
  FROM alfa_snapshot
  UNION ALL
  SELECT 'Beta Market', file_path, product_price, NULL, regexp_extract(file_path, '^raw/([^/]+)/', 1) = 'beta',
         CASE WHEN regexp_extract(file_path, '([^/]+)\.csv$', 1) LIKE 'beta-_%'
              THEN substr(regexp_extract(file_path, '([^/]+)\.csv$', 1), 6) END
  FROM beta_snapshot
  UNION ALL
  SELECT 'Gama', file_path, NULL, CASE WHEN isfinite(product_price) THEN product_price END,
         regexp_extract(file_path, '^raw/([^/]+)/', 1) = 'gama',
         nullif(regexp_extract(regexp_extract(file_path, '([^/]+)\.csv$', 1), '^(.+)_[0-9]{8}$', 1), '')
  FROM gama_snapshot
), stripped AS (
  SELECT *, regexp_replace(split_part(replace(price_text, '€', ''), '/', 1),
              '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS t1
  FROM raw_rows
), priced AS (
  SELECT source,
         try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d')::DATE AS snapshot_date,
         CASE WHEN source = 'Gama' THEN num
              WHEN regexp_matches(t2, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t2 AS DOUBLE) END AS price
  FROM (SELECT *, CASE WHEN contains(t1, ',') THEN replace(replace(t1, '.', ''), ',', '.') ELSE t1 END AS t2 FROM stripped)
  WHERE regexp_matches(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$') AND retailer_ok
    AND category IS NOT NULL AND category <> ''
    AND try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d') IS NOT NULL
)
SELECT source, snapshot_date, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
       quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM priced GROUP BY source, snapshot_date
