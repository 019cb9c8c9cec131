-- Calendar-year returns from adjusted year-end prices.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
),
ye AS (SELECT gvkey, iid, CAST(year(datadate) AS INTEGER) AS year, arg_max(prccd / ajexdi, datadate) AS year_end_price
       FROM cur WHERE prccd IS NOT NULL AND ajexdi IS NOT NULL AND ajexdi <> 0 GROUP BY ALL)
SELECT a.gvkey, a.iid, a.year, a.year_end_price, a.year_end_price / b.year_end_price - 1 AS ret
FROM ye a LEFT JOIN ye b ON a.gvkey = b.gvkey AND a.iid = b.iid AND b.year = a.year - 1
