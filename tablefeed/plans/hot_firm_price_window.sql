-- One firm's stored rows from 2024-01-01, numbered in date order.
SELECT row_number() OVER (ORDER BY datadate, iid, loaded_at) AS ord, iid, datadate, prccd, cshtrd, loaded_at
FROM prices_daily WHERE gvkey = 17384 AND datadate >= DATE '2024-01-01'
