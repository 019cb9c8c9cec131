-- Top 20 listing-days by traded value per year.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
)
SELECT * FROM (
  SELECT CAST(year(datadate) AS INTEGER) AS year,
    CAST(row_number() OVER (PARTITION BY year(datadate)
      ORDER BY prccd * cshtrd DESC, gvkey, iid, datadate) AS INTEGER) AS rank,
    gvkey, iid, datadate, prccd * cshtrd AS dollar_volume
  FROM cur WHERE prccd IS NOT NULL AND cshtrd IS NOT NULL)
WHERE rank <= 20
