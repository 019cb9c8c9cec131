-- Firms with their current price coverage, firms without prices included.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
)
SELECT f.gvkey, f.conm, count(DISTINCT c.iid) AS n_listings, count(c.gvkey) AS n_rows,
  min(c.datadate) AS first_date, max(c.datadate) AS last_date
FROM firms f LEFT JOIN cur c ON c.gvkey = f.gvkey
GROUP BY f.gvkey, f.conm
