-- Archive rows and distinct products carrying each gama label; the label
-- list is Python-list text of {'alt': ..., 'title': ...} records.
WITH parsed AS (
  SELECT product_id,
         list_transform(
           list_zip(regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 1), regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 2),
                    regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 3), regexp_extract_all(product_labels, '\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}', 4)),
           lambda x: {'alt': regexp_replace(concat(x[1], x[2]), '\\(.)', '\1', 'g'), 'title': regexp_replace(concat(x[3], x[4]), '\\(.)', '\1', 'g')}) AS labels
  FROM gama_snapshot
  WHERE regexp_matches(product_labels, '^\[(\{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\}(, \{''alt'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)"), ''title'': (?:''((?:[^''\\]|\\.)*)''|"((?:[^"\\]|\\.)*)")\})*)?\]$')
), exploded AS (
  SELECT product_id, unnest(list_distinct(labels)) AS l FROM parsed
)
SELECT l.alt AS alt, l.title AS title, count(*) AS rows, count(DISTINCT product_id) AS products
FROM exploded GROUP BY 1, 2
