-- Yearly beta of each listing against the equal-weighted market.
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
),
m AS (SELECT datadate, avg(ret) AS mk FROM rets WHERE ret IS NOT NULL GROUP BY datadate)
SELECT gvkey, iid, CAST(year(r.datadate) AS INTEGER) AS year, count(*) AS n_days,
  covar_pop(ret, mk) / var_pop(mk) AS beta
FROM rets r JOIN m USING (datadate) WHERE ret IS NOT NULL
GROUP BY gvkey, iid, year(r.datadate)
HAVING count(*) >= 100 AND var_pop(mk) <> 0
