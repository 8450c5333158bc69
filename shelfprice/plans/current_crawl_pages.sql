-- Rows of each listing's current crawl: the crawl whose earliest fetch is
-- latest, ties to the larger crawl id.
WITH crawls AS (
  SELECT retailer, store_id, category, snapshot_date, crawl_id, min(fetched_at) AS started
  FROM landed_pages GROUP BY ALL
), current AS (
  SELECT retailer, store_id, category, snapshot_date,
         arg_max(crawl_id, (started, crawl_id)) AS crawl_id
  FROM crawls GROUP BY ALL
)
SELECT p.page_id, p.crawl_id, p.retailer, p.store_id, p.category, p.snapshot_date, p.page_no, p.status
FROM landed_pages p JOIN current c USING (retailer, store_id, category, snapshot_date, crawl_id)
