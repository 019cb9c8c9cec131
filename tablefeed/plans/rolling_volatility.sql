-- Trailing 21-row sample volatility of returns.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
),
rets AS (
  SELECT gvkey, iid, datadate,
    CASE WHEN prccd IS NOT NULL AND ajexdi IS NOT NULL AND ajexdi <> 0 THEN prccd / ajexdi END AS adj_close,
    CASE WHEN prccd <> 0 AND ajexdi <> 0 AND lag(prccd) OVER w <> 0 AND lag(ajexdi) OVER w <> 0
      THEN (prccd / ajexdi) / (lag(prccd) OVER w / lag(ajexdi) OVER w) - 1 END AS ret
  FROM cur WINDOW w AS (PARTITION BY gvkey, iid ORDER BY datadate)
)
SELECT gvkey, iid, datadate, vol_21 FROM (
  SELECT gvkey, iid, datadate,
    count(ret) OVER w AS n, stddev_samp(ret) OVER w AS vol_21
  FROM rets WINDOW w AS (PARTITION BY gvkey, iid ORDER BY datadate ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
WHERE n = 21
