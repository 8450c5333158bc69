-- Hourly pages and failed fetches per retailer by fetch hour, counting rows
-- that landed at most 14 days after their fetch.
SELECT retailer, date_trunc('hour', fetched_at) AS hour, count(*) AS pages,
       sum(CASE WHEN status IS DISTINCT FROM 200 OR html IS NULL THEN 1 ELSE 0 END) AS failed,
       sum(CASE WHEN status IS DISTINCT FROM 200 OR html IS NULL THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM landed_pages
WHERE epoch_us(landed_at - fetched_at) <= 14 * CAST(86400000000 AS BIGINT)
GROUP BY 1, 2
