-- Median price per g or ml of gama rows carrying each label against unlabelled
-- rows of the same category and unit (default pack-size reading).
WITH source_names AS (SELECT DISTINCT product_name FROM gama_snapshot WHERE product_name IS NOT NULL),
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
  FROM source_names
),
standard AS (
  SELECT product_name,
    CASE WHEN unit = 'kg' THEN value * 1000 WHEN unit = 'g' THEN value
         WHEN unit = 'l' THEN value * 1000 WHEN unit = 'ml' THEN value END AS amount,
    CASE WHEN unit IN ('kg', 'g') THEN 'g' WHEN unit IN ('l', 'ml') THEN 'ml' END AS amount_unit,
    CASE WHEN unit IN ('unit', 'un', 'par', 'pieces', 'dozen', 'meia dúzia', 'rolos', 'doses') THEN count END AS pieces
  FROM parsed
),
labelled AS (
  SELECT product_name, product_price, product_category,
         list_transform(
           list_zip(regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 1), regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 2),
                    regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 3), regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 4)),
           lambda x: {'alt': regexp_replace(concat(x[1], x[2]), '\\(.)', '\1', 'g'), 'title': regexp_replace(concat(x[3], x[4]), '\\(.)', '\1', 'g')}) AS labels
  FROM gama_snapshot
  WHERE regexp_matches(product_labels, '^\[(\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}(, \{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\})*)?\]$')
),
priced AS (
  SELECT p.product_category, s.amount_unit, p.labels,
         CASE WHEN s.amount <> 0 THEN p.product_price / s.amount END AS ppu
  FROM labelled p LEFT JOIN standard s ON p.product_name = s.product_name
), with_label AS (
  SELECT product_category, amount_unit, label, quantile_cont(ppu, 0.5) AS with_label
  FROM (SELECT product_category, amount_unit, ppu, unnest(list_distinct(list_transform(labels, lambda l: l.alt))) AS label
        FROM priced WHERE ppu IS NOT NULL)
  GROUP BY ALL
), without_label AS (
  SELECT product_category, amount_unit, quantile_cont(ppu, 0.5) AS without_label
  FROM priced WHERE ppu IS NOT NULL AND len(labels) = 0
  GROUP BY ALL
)
SELECT w.product_category, w.amount_unit AS weight_unit, w.label, w.with_label, o.without_label,
       w.with_label / o.without_label - 1 AS premium
FROM with_label w JOIN without_label o
  ON w.product_category IS NOT DISTINCT FROM o.product_category AND w.amount_unit IS NOT DISTINCT FROM o.amount_unit
