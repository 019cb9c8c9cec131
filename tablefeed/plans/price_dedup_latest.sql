-- Current price rows: one per listing and day, latest loaded version.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
)
SELECT gvkey, iid, datadate, tic, prccd, prchd, prcld, cshtrd, ajexdi, curcdd, loaded_at FROM cur
