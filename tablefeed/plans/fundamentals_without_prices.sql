-- Industrial firm-years without a priced day in the statement's twelve months.
WITH p AS (SELECT gvkey, fyear, max(datadate) AS datadate FROM fundamentals WHERE indfmt = 'INDL' GROUP BY ALL)
SELECT gvkey, fyear, datadate FROM p
WHERE NOT EXISTS (SELECT 1 FROM prices_daily d WHERE d.gvkey = p.gvkey AND d.prccd IS NOT NULL
  AND d.datadate > CAST(p.datadate - INTERVAL 12 MONTH AS DATE) AND d.datadate <= p.datadate)
