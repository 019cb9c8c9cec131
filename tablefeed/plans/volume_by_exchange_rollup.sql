-- Yearly volume by exchange with rollup subtotals.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
)
SELECT CAST(year(c.datadate) AS INTEGER) AS year, f.exchg, count(*) AS n_rows,
  sum(c.cshtrd) AS total_volume, count(DISTINCT c.gvkey) AS n_firms
FROM cur c JOIN firms f ON f.gvkey = c.gvkey
GROUP BY ROLLUP (year(c.datadate), f.exchg)
