-- Per crawl: pages, failures, duration, past-midnight flag and landing delay.
SELECT crawl_id, any_value(retailer) AS retailer, any_value(store_id) AS store_id,
       any_value(category) AS category, any_value(snapshot_date) AS snapshot_date,
       CAST(count(*) AS INTEGER) AS pages,
       CAST(sum(CASE WHEN status IS DISTINCT FROM 200 OR html IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS failed,
       min(fetched_at) AS started, max(fetched_at) AS finished,
       CAST(floor(epoch_us(max(fetched_at) - min(fetched_at)) / 1000000) AS BIGINT) AS seconds,
       CAST(max(fetched_at) AS DATE) > any_value(snapshot_date) AS past_midnight,
       CAST(floor(max(epoch_us(landed_at - fetched_at)) / 1000000) AS BIGINT) AS max_landing_delay_seconds
FROM landed_pages GROUP BY crawl_id
