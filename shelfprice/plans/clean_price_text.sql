-- Every distinct archive price text with its number, or null when the text
-- is not a plain number after the euro-text rules.
WITH texts AS (
  SELECT DISTINCT price_text FROM (
    SELECT product_price AS price_text FROM beta_snapshot
    UNION ALL SELECT price_per_unit FROM alfa_snapshot) WHERE price_text IS NOT NULL
), stripped AS (
  SELECT price_text, regexp_replace(split_part(replace(price_text, '€', ''), '/', 1),
              '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS t1
  FROM texts
), normalised AS (
  SELECT price_text, CASE WHEN contains(t1, ',') THEN replace(replace(t1, '.', ''), ',', '.') ELSE t1 END AS t2
  FROM stripped
)
SELECT price_text,
       CASE WHEN regexp_matches(t2, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t2 AS DOUBLE) END AS price
FROM normalised
