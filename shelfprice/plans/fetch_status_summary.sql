-- Landed pages per retailer, day and status class, with their share of the day.
SELECT retailer, snapshot_date,
       CASE WHEN status IS NULL THEN 'none' ELSE substr(CAST(status AS VARCHAR), 1, 1) || 'xx' END AS status_class,
       count(*) AS pages,
       count(*) / sum(count(*)) OVER (PARTITION BY retailer, snapshot_date) AS share
FROM landed_pages GROUP BY 1, 2, 3
