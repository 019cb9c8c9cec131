-- Price keys held by two or more stored rows.
SELECT gvkey, iid, datadate, count(*) AS n_rows, count(DISTINCT prccd) AS n_closes,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prices_daily d
      WHERE d.gvkey = p.gvkey AND d.iid = p.iid AND d.datadate = p.datadate)) AS n_identical,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM prices_daily p
WHERE gvkey IS NOT NULL AND iid IS NOT NULL AND datadate IS NOT NULL
GROUP BY gvkey, iid, datadate
HAVING count(*) >= 2
