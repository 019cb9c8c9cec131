-- Changes of the cumulative adjustment factor per listing.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
),
f AS (SELECT gvkey, iid, datadate, ajexdi,
        lag(ajexdi) OVER (PARTITION BY gvkey, iid ORDER BY datadate) AS factor_before
      FROM cur WHERE ajexdi IS NOT NULL)
SELECT gvkey, iid, datadate, factor_before, ajexdi AS factor_after, factor_before / ajexdi AS ratio
FROM f WHERE factor_before IS NOT NULL AND factor_before <> ajexdi
