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
names AS (SELECT DISTINCT product_name FROM typed WHERE product_name IS NOT NULL),
parsed AS (
  SELECT product_name,
    CASE
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)') THEN
        CASE WHEN regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)', 2) IN ('dozen', 'meia dúzia')
             THEN 12 * CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)', 1) AS DOUBLE) END
      WHEN contains(product_name, 'm') AND NOT contains(product_name, 'ml') AND regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)') THEN NULL
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(cl|ml)') THEN CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(cl|ml)', 2) AS DOUBLE)
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)') THEN CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)', 2) AS DOUBLE)
      WHEN regexp_matches(product_name, '(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)') THEN CAST(regexp_extract(product_name, '(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)', 1) AS DOUBLE)
    END AS value,
    CASE
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)') THEN regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)', 2)
      WHEN contains(product_name, 'm') AND NOT contains(product_name, 'ml') AND regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)') THEN regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)', 2)
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(cl|ml)') THEN regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(cl|ml)', 3)
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)') THEN regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)', 4)
      WHEN regexp_matches(product_name, '(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)') THEN regexp_extract(product_name, '(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)', 3)
    END AS unit,
    CASE
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)') THEN TRY_CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia|par|rolos|doses)', 1) AS BIGINT)
      WHEN contains(product_name, 'm') AND NOT contains(product_name, 'ml') AND regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)') THEN TRY_CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)', 1) AS BIGINT)
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(cl|ml)') THEN TRY_CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(cl|ml)', 1) AS BIGINT)
      WHEN regexp_matches(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)') THEN TRY_CAST(regexp_extract(product_name, '(\d+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*x[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(\d+(\.\d+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml)', 1) AS BIGINT)
    END AS count
  FROM names
), standard AS (
  SELECT product_name,
    CASE WHEN unit = 'kg' THEN value * 1000 WHEN unit = 'g' THEN value
         WHEN unit = 'l' THEN value * 1000 WHEN unit = 'ml' THEN value END AS amount,
    CASE WHEN unit IN ('kg', 'g') THEN 'g' WHEN unit IN ('l', 'ml') THEN 'ml' END AS amount_unit,
    CASE WHEN unit IN ('unit', 'un', 'par', 'pieces', 'dozen', 'meia dúzia', 'rolos', 'doses') THEN count END AS pieces
  FROM parsed
), unit_rows AS (
  SELECT t.retailer, t.source, t.store_id, t.snapshot_date, t.category, t.product_id, t.product_name,
         t.listed_price AS price, s.amount, s.amount_unit, s.pieces,
         CASE WHEN s.amount <> 0 THEN t.listed_price / s.amount END AS price_per_unit
  FROM typed t LEFT JOIN standard s ON t.product_name = s.product_name
  WHERE t.well_formed
), per_product AS (
  SELECT source, snapshot_date, category, amount_unit, product_id, min(price_per_unit) AS price_per_unit
  FROM unit_rows WHERE price_per_unit IS NOT NULL AND product_id IS NOT NULL
  GROUP BY ALL
)
SELECT source, snapshot_date, category, amount_unit, count(*) AS products, min(price_per_unit) AS min,
       quantile_cont(price_per_unit, 0.5) AS median, max(price_per_unit) AS max
FROM per_product GROUP BY ALL
