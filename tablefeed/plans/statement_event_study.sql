-- Returns against the market around published statements, by the direction of income.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
),
rets AS (
  SELECT gvkey, iid, datadate, row_number() OVER w AS pos,
    CASE WHEN prccd <> 0 AND ajexdi <> 0 AND lag(prccd) OVER w <> 0 AND lag(ajexdi) OVER w <> 0
      THEN (prccd / ajexdi) / (lag(prccd) OVER w / lag(ajexdi) OVER w) - 1 END AS ret
  FROM cur WINDOW w AS (PARTITION BY gvkey, iid ORDER BY datadate)
),
market AS (SELECT datadate, avg(ret) AS ew_return FROM rets WHERE ret IS NOT NULL GROUP BY datadate),
first_told AS (
  SELECT gvkey, datadate, CAST(upd AS DATE) AS told, ni FROM fundamentals
  WHERE indfmt = 'INDL' AND consol = 'C'
  QUALIFY row_number() OVER (PARTITION BY gvkey, datadate ORDER BY upd, ni DESC NULLS LAST) = 1
),
news AS (
  SELECT *, CASE WHEN ni > lag(ni) OVER w THEN 'up' WHEN ni < lag(ni) OVER w THEN 'down' END AS direction
  FROM first_told WINDOW w AS (PARTITION BY gvkey ORDER BY datadate)
),
events AS (
  SELECT n.direction, r.gvkey, r.iid, min(r.pos) AS event
  FROM news n JOIN rets r ON r.gvkey = n.gvkey AND r.datadate BETWEEN n.told + 1 AND n.told + 7
  WHERE n.direction IS NOT NULL
  GROUP BY n.direction, n.datadate, r.gvkey, r.iid
),
means AS (
  SELECT e.direction, CAST(r.pos - e.event AS INTEGER) AS day_offset, count(*) AS n_returns,
    avg(r.ret - m.ew_return) AS mean_abnormal
  FROM events e
  JOIN rets r ON r.gvkey = e.gvkey AND r.iid = e.iid AND r.pos BETWEEN e.event - 10 AND e.event + 10
  JOIN market m ON m.datadate = r.datadate
  WHERE r.ret IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY direction ORDER BY day_offset) AS cum_abnormal FROM means
