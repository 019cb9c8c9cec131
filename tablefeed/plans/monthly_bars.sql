-- Monthly OHLCV bars per listing.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
)
SELECT gvkey, iid, CAST(date_trunc('month', datadate) AS DATE) AS month,
  arg_min(prccd, datadate) FILTER (WHERE prccd IS NOT NULL) AS first_close,
  max(prchd) AS high, min(prcld) AS low,
  arg_max(prccd, datadate) FILTER (WHERE prccd IS NOT NULL) AS last_close,
  sum(cshtrd) AS volume, count(*) AS n_days
FROM cur GROUP BY ALL
