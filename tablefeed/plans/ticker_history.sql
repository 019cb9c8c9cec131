-- Ticker usage spans per listing with the number of firms sharing each ticker.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
),
t AS (SELECT trim(tic, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '||chr(133)||chr(160)) AS tic, gvkey, iid, datadate FROM cur),
s AS (SELECT tic, gvkey, iid, min(datadate) AS first_date, max(datadate) AS last_date, count(*) AS n_rows
      FROM t WHERE tic IS NOT NULL AND tic <> '' GROUP BY ALL)
SELECT s.*, count(DISTINCT gvkey) OVER (PARTITION BY tic) AS n_holders FROM s
