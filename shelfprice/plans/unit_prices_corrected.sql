-- Corrected pack-size reading: any case, '×' as 'x', decimal comma, word
-- boundaries (consumed boundary characters stand in for look-arounds, as only
-- the first match counts), centilitres, multipack totals, 6 per half dozen
-- and 12 per dozen.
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
names AS (SELECT DISTINCT product_name AS n FROM typed WHERE product_name IS NOT NULL),
positions AS (
  SELECT n,
    CASE WHEN regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])(?:([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*)?(meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia)(?:[^\p{L}]|$)') THEN strpos(n, regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])(?:([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*)?(meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia)(?:[^\p{L}]|$)', 0)) ELSE 0 END AS half_at,
    CASE WHEN regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|par|rolos|doses)(?:[^\p{L}]|$)') THEN strpos(n, regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|par|rolos|doses)(?:[^\p{L}]|$)', 0)) ELSE 0 END AS piece_at
  FROM names
), standard AS (
  SELECT n AS product_name,
    CASE
      WHEN half_at > 0 AND (piece_at = 0 OR half_at < piece_at) THEN NULL
      WHEN piece_at > 0 THEN NULL
      WHEN contains(lower(n), 'm') AND NOT contains(lower(n), 'ml') AND regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)(?:[^\p{L}]|$)') THEN NULL
      WHEN regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)') THEN CAST(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 1) AS DOUBLE) * (CASE lower(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 3)) WHEN 'kg' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2), ',', '.') AS DOUBLE) * 1000 WHEN 'g' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2), ',', '.') AS DOUBLE) WHEN 'l' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2), ',', '.') AS DOUBLE) * 1000 WHEN 'ml' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2), ',', '.') AS DOUBLE) WHEN 'cl' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2), ',', '.') AS DOUBLE) * 10 END)
      WHEN regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)') THEN CASE lower(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2)) WHEN 'kg' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 1), ',', '.') AS DOUBLE) * 1000 WHEN 'g' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 1), ',', '.') AS DOUBLE) WHEN 'l' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 1), ',', '.') AS DOUBLE) * 1000 WHEN 'ml' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 1), ',', '.') AS DOUBLE) WHEN 'cl' THEN CAST(replace(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 1), ',', '.') AS DOUBLE) * 10 END
    END AS amount,
    CASE
      WHEN half_at > 0 AND (piece_at = 0 OR half_at < piece_at) THEN NULL
      WHEN piece_at > 0 THEN NULL
      WHEN contains(lower(n), 'm') AND NOT contains(lower(n), 'ml') AND regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(mt|m)(?:[^\p{L}]|$)') THEN NULL
      WHEN regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)') THEN CASE WHEN lower(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*[x×][\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 3)) IN ('kg', 'g') THEN 'g' ELSE 'ml' END
      WHEN regexp_matches(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)') THEN CASE WHEN lower(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+(?:[.,][0-9]+)?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(kg|g|l|ml|cl)(?:[^\p{L}]|$)', 2)) IN ('kg', 'g') THEN 'g' ELSE 'ml' END
    END AS amount_unit,
    CASE
      WHEN half_at > 0 AND (piece_at = 0 OR half_at < piece_at)
        THEN 6 * coalesce(TRY_CAST(nullif(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])(?:([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*)?(meia[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*dúzia)(?:[^\p{L}]|$)', 1), '') AS BIGINT), 1)
      WHEN piece_at > 0 THEN
        CASE WHEN lower(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|par|rolos|doses)(?:[^\p{L}]|$)', 2)) = 'dozen'
             THEN 12 * TRY_CAST(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|par|rolos|doses)(?:[^\p{L}]|$)', 1) AS BIGINT)
             ELSE TRY_CAST(regexp_extract(n, '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]+)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*(un|pieces|dozen|unit|par|rolos|doses)(?:[^\p{L}]|$)', 1) AS BIGINT) END
    END AS pieces
  FROM positions
)
SELECT t.retailer, t.source, t.store_id, t.snapshot_date, t.category, t.product_id, t.product_name,
       t.listed_price AS price, s.amount, s.amount_unit, s.pieces,
       CASE WHEN s.amount <> 0 THEN t.listed_price / s.amount END AS price_per_unit
FROM typed t LEFT JOIN standard s ON t.product_name = s.product_name
WHERE t.well_formed
