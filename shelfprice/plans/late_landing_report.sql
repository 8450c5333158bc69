-- Landed pages that reached the table more than a day after their fetch.
SELECT page_id, crawl_id, retailer, snapshot_date, fetched_at, landed_at,
       epoch_us(landed_at - fetched_at) / 3.6e9 AS delay_hours
FROM landed_pages
WHERE epoch_us(landed_at - fetched_at) > 86400000000
