-- Share of the retailer's own brand among distinct alfa products per category and day.
SELECT cgid, snapshot_date, count(DISTINCT product_id) AS products,
       count(DISTINCT CASE WHEN brand = 'Alfa' THEN product_id END) AS own_brand,
       count(DISTINCT CASE WHEN brand = 'Alfa' THEN product_id END) / count(DISTINCT product_id) AS share
FROM (
  SELECT cgid, product_id, brand,
         try_strptime(regexp_extract(file_path, '^raw/([^/]+)/([0-9]{6})/([0-9]{8})/', 3), '%Y%m%d')::DATE AS snapshot_date
  FROM alfa_snapshot
  WHERE product_id IS NOT NULL
    AND regexp_matches(file_path, '^raw/alfa/([0-9]{6})/([0-9]{8})/([^/]+)\.csv$')
)
WHERE snapshot_date IS NOT NULL
GROUP BY cgid, snapshot_date
